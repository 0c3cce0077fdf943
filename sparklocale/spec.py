"""Declared translatable surface of each resource type.

A spec is read from a ``field_specs`` table: one row per leaf of each field.  It is
declaration metadata (a handful of rows per type, independent of how many documents
exist), so it is read once on the driver and turned into Column expressions.  No
document data is ever collected.

Leaf paths address positions inside a field's value:

* ``''``            the field itself
* ``/name``         a struct key
* ``/*``            any array index
* ``/*[tag]``       an array element whose tag column equals ``tag``
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field as dc_field, replace

from pyspark.sql import Column, DataFrame

# Field kinds with inner structure; everything else is a scalar.
CONTAINER_KINDS = ("group", "array", "blocks", "richText", "json")
# Field kinds that are trees of unknown depth, stored as JSON text.
TREE_KINDS = ("richText", "json")
# Rich-text keys that carry translatable strings when a JSON leaf declares no patterns.
DEFAULT_TREE_KEYS = ("text", "url", "alt")
# Locales the documents may be stored in, compared exactly.
CONFIGURED_LOCALES = ("en", "fr", "es", "de", "ja")
DEFAULT_LOCALE = "en"
SINGLETON_PREFIX = "global:"
# Largest declaration table accepted; specs are metadata, not data.
MAX_SPEC_ROWS = 100_000


class SpecError(ValueError):
    """A declaration that cannot be applied to its document table."""


_STEP = re.compile(r"/(\*\[([^\]]*)\]|\*|[^/]*)")


@dataclass(frozen=True)
class Step:
    """One step of a leaf path: a struct key, any array element, or a tagged element."""

    kind: str  # 'key' | 'each' | 'tagged'
    name: str | None = None
    tag: str | None = None


def parse_leaf_path(path: str) -> tuple[Step, ...]:
    if path == "":
        return ()
    steps = []
    pos = 0
    while pos < len(path):
        m = _STEP.match(path, pos)
        if not m:
            raise SpecError(f"bad leaf path {path!r}")
        token = m.group(1)
        if token == "*":
            steps.append(Step("each"))
        elif token.startswith("*["):
            steps.append(Step("tagged", tag=m.group(2)))
        else:
            steps.append(Step("key", name=token.replace("~1", "/").replace("~0", "~")))
        pos = m.end()
    return tuple(steps)


@dataclass(frozen=True)
class Leaf:
    path: str
    kind: str  # 'scalar' | 'json' | 'none'
    localized: bool
    required: bool
    min_length: int | None
    max_length: int | None
    keys: tuple[str, ...] | None
    steps: tuple[Step, ...]

    @property
    def key_patterns(self) -> tuple[str, ...]:
        """Key patterns for a JSON leaf; an empty or missing list means the rich-text defaults."""
        return self.keys if self.keys else DEFAULT_TREE_KEYS

    @property
    def depth(self) -> int:
        return len(self.steps)


@dataclass(frozen=True)
class FieldHook:
    """User functions that translate a top-level field their own way.

    ``extract`` turns a value into the text sent out, ``apply`` turns the source value and the
    translated text into the value written.  A text that is extracted can't be written back by
    the declared leaves, so ``extract`` needs ``apply``; ``apply`` may stand alone.
    """

    apply: Callable[[Column, Column], Column] | None = None
    extract: Callable[[Column], Column] | None = None

    def __post_init__(self):
        if self.apply is None:
            raise SpecError("a field's extract function needs an apply function" if self.extract else "a field hook needs a function")


@dataclass(frozen=True)
class Field:
    resource_type: str
    name: str
    field_kind: str
    position: int
    leaves: tuple[Leaf, ...]
    required: bool
    is_unique: bool
    content_type: str | None
    behavior: str | None
    as_label: bool
    label: str | None
    hook: FieldHook | None = None

    @property
    def extracts_text(self) -> bool:
        """Whether the field is sent as one text by its user function."""
        return self.hook is not None and self.hook.extract is not None

    @property
    def ships_whole(self) -> bool:
        """Whether a JSON field without key patterns is sent as one atom."""
        top = self.top_leaf
        return self.field_kind == "json" and top is not None and top.kind == "json" and not top.keys

    @property
    def is_nested(self) -> bool:
        """Whether a typed container has trees, or leaves below more than one key."""
        depth = 1 if self.field_kind == "group" else 2
        return self.is_container and not self.is_tree and any(lf.kind == "json" or lf.depth != depth for lf in self.localized_leaves)

    @property
    def is_container(self) -> bool:
        return self.field_kind in CONTAINER_KINDS

    @property
    def is_tree(self) -> bool:
        return self.field_kind in TREE_KINDS

    @property
    def localized_leaves(self) -> tuple[Leaf, ...]:
        return tuple(lf for lf in self.leaves if lf.localized and lf.kind != "none")

    @property
    def translatable(self) -> bool:
        return bool(self.localized_leaves)

    @property
    def top_leaf(self) -> Leaf | None:
        for lf in self.leaves:
            if lf.path == "":
                return lf
        return None

    @property
    def is_scalar_field(self) -> bool:
        top = self.top_leaf
        return not self.is_container and top is not None and top.kind == "scalar"

    @property
    def seed_required(self) -> bool:
        """Whether import fills this field from the source when an item leaves it out.

        Groups, arrays and blocks always count as required; scalars, rich text and JSON
        only when declared so.
        """
        if self.field_kind in ("group", "array", "blocks"):
            return True
        top = self.top_leaf
        return bool(top and top.required)

    @property
    def export_content_type(self) -> str | None:
        if self.content_type:
            return self.content_type
        return "JSON" if self.is_container else None


@dataclass(frozen=True)
class ResourceType:
    name: str
    exposed: bool
    first_seen: int
    fields: tuple[Field, ...]

    @property
    def is_singleton(self) -> bool:
        return self.name.startswith(SINGLETON_PREFIX)

    @property
    def kind(self) -> str:
        return "singleton" if self.is_singleton else "collection"

    @property
    def slug(self) -> str | None:
        return self.name[len(SINGLETON_PREFIX):] if self.is_singleton else None

    @property
    def translatable_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.translatable)

    def field(self, name: str) -> Field | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @property
    def label_field(self) -> Field | None:
        """The field whose value labels an exported document.

        The first localized top-level scalar by position named ``title`` or ``name``;
        an ``as_label`` annotation does not change the exported value.
        """
        for f in self.translatable_fields:
            if f.is_scalar_field and f.name in ("title", "name"):
                return f
        return None

    @property
    def catalog_label_field(self) -> Field | None:
        """The field the catalog marks as the label: ``as_label`` wins, else ``label_field``."""
        for f in self.translatable_fields:
            if f.as_label:
                return f
        return self.label_field


@dataclass
class Spec:
    types: dict[str, ResourceType] = dc_field(default_factory=dict)

    @classmethod
    def from_frame(cls, specs: DataFrame) -> "Spec":
        from pyspark.sql import functions as F

        numbered = specs.withColumn("_row", F.monotonically_increasing_id())
        rows = numbered.orderBy("_row").limit(MAX_SPEC_ROWS + 1).collect()
        if len(rows) > MAX_SPEC_ROWS:
            raise SpecError("field_specs is larger than a declaration table can be")
        return cls.from_rows([r.asDict() for r in rows])

    @classmethod
    def from_rows(cls, rows: list[dict]) -> "Spec":
        by_type: dict[str, dict[str, list[dict]]] = {}
        first_seen: dict[str, int] = {}
        seen_leaf: set[tuple[str, str, str]] = set()
        for i, r in enumerate(rows):
            key = (r["resource_type"], r["field_name"], r["leaf_path"])
            if key in seen_leaf:
                continue
            seen_leaf.add(key)
            first_seen.setdefault(r["resource_type"], i)
            by_type.setdefault(r["resource_type"], {}).setdefault(r["field_name"], []).append(r)
        types: dict[str, ResourceType] = {}
        exposed_of: dict[str, bool] = {}
        for r in rows:
            exposed_of[r["resource_type"]] = exposed_of.get(r["resource_type"], False) or bool(r["exposed"])
        for rtype, fields in by_type.items():
            built = []
            for fname, frows in fields.items():
                leaves = tuple(
                    Leaf(
                        path=fr["leaf_path"] or "",
                        kind=fr["leaf_kind"],
                        localized=bool(fr["localized"]),
                        required=bool(fr["required"]),
                        min_length=fr.get("min_length"),
                        max_length=fr.get("max_length"),
                        keys=tuple(fr["translatable_keys"]) if fr.get("translatable_keys") else None,
                        steps=parse_leaf_path(fr["leaf_path"] or ""),
                    )
                    for fr in frows
                )
                first = frows[0]
                built.append(
                    Field(
                        resource_type=rtype,
                        name=fname,
                        field_kind=first["field_kind"],
                        position=min(int(fr["position"]) for fr in frows),
                        leaves=leaves,
                        required=any(bool(fr["required"]) for fr in frows),
                        is_unique=any(bool(fr["is_unique"]) for fr in frows),
                        content_type=next((fr["content_type"] for fr in frows if fr.get("content_type")), None),
                        behavior=next((fr["behavior"] for fr in frows if fr.get("behavior")), None),
                        as_label=any(bool(fr["as_label"]) for fr in frows),
                        label=next((fr["label"] for fr in frows if fr.get("label")), None),
                    )
                )
            built.sort(key=lambda f: f.position)
            types[rtype] = ResourceType(rtype, exposed_of[rtype], first_seen[rtype], tuple(built))
        return cls(types)

    def with_hooks(self, hooks: dict[tuple[str, str], FieldHook]) -> "Spec":
        """These declarations with user functions for fields, by type and field name.

        Export and import both read them from the field.
        """
        for rtype, name in hooks:
            if rtype not in self.types or self.types[rtype].field(name) is None:
                raise SpecError(f"{rtype} has no field {name!r}")
        return Spec(
            {
                t.name: replace(t, fields=tuple(replace(f, hook=hooks.get((t.name, f.name), f.hook)) for f in t.fields))
                for t in self.types.values()
            }
        )

    def exposed(self, requested: list[str] | None = None) -> list[ResourceType]:
        """Types allow-listed for sync with at least one localized leaf, in export order.

        Collections come first, then singletons, each in declaration order.  ``requested``
        (exact names) narrows the list; ``None`` keeps all.
        """
        chosen = [
            t
            for t in self.types.values()
            if t.exposed and t.translatable_fields and (requested is None or t.name in requested)
        ]
        return sorted(chosen, key=lambda t: (t.is_singleton, t.first_seen))

    def exposed_collections(self) -> list[ResourceType]:
        return [t for t in self.exposed() if not t.is_singleton]

    def exposed_singletons(self) -> list[ResourceType]:
        return [t for t in self.exposed() if t.is_singleton]

    def __getitem__(self, name: str) -> ResourceType:
        return self.types[name]


def display_label(name: str) -> str:
    """Human label from a field or type name: split on ``_``, ``-`` and lower-to-upper case
    changes, raise each word's first letter and keep the rest."""
    spaced = re.sub(r"([a-z])([A-Z])", r"\1 \2", re.sub(r"[_\-]+", " ", name))
    words = spaced.split()
    if not words:
        return name
    return " ".join(w[0].upper() + w[1:] for w in words)
