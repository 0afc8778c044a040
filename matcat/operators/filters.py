"""One composable matrix filter, compiled to a single boolean Column.

Every option is optional and the options are ANDed; an unset option adds
nothing.  The same predicate code serves two forms:

* ``FilterSpec`` - one filter given in Python, for ``df.where(spec.to_column())``;
* a table of compiled searches (see ``searches``), where each option is a
  column and an unset option is null, matched against the catalog in one join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from matcat.functions.pynum import in_range

Range = tuple[float | int | None, float | int | None]

# option -> catalog or page column it tests
INT_RANGES = {
    "rows": "rows",
    "cols": "cols",
    "nnz": "nnz",
    "rank": "numerical_rank",
    "null_dim": "null_space_dim",
    "scc": "num_strong_components",
    "dmperm_blocks": "num_dmperm_blocks",
    "structural_rank": "structural_rank",
}
FLOAT_RANGES = {"cond": "condition_number", "norm": "matrix_norm"}
TEXT_OPTIONS = ("field", "group", "name", "kind", "structure")
PAGE_RANGES = ("cond", "norm", "rank", "null_dim", "scc", "dmperm_blocks", "structural_rank")


def folded(value: Column) -> Column:
    """Lower-case text of a tested column; a null value counts as empty text."""
    return F.lower(F.coalesce(value, F.lit("")))


def contains_ci(value: Column, text: Column) -> Column:
    """Case-folded substring test; a null value counts as empty text."""
    return F.contains(folded(value), F.lower(text))


def predicate(
    cat: Callable[[str], Column],
    opt: Callable[[str], Column | None],
    table_form: bool,
    contains: Callable[[Column, Column], Column] = contains_ci,
) -> Column:
    """AND of every option's test.

    ``cat(column)`` gives the tested row's column; ``opt(name)`` gives the
    option value (a literal, a column of a searches table, or None when the
    option is not set at all).  In table form every term is guarded by
    "option is null", so one expression serves rows that set any subset.
    ``contains`` tests a text; give ``F.contains`` for texts already lower-case.
    """
    terms: list[Column] = []

    def add(is_set: Column, term: Column) -> None:
        terms.append(~is_set | F.coalesce(term, F.lit(False)) if table_form else F.coalesce(term, F.lit(False)))

    def flag(name: str, column: str, null_as_false: bool) -> None:
        o = opt(name)
        if o is None:
            return
        value = F.coalesce(cat(column), F.lit(False)) if null_as_false else cat(column)
        add(o.isNotNull(), value == o)

    flag("spd", "spd", null_as_false=True)
    flag("posdef", "posdef", null_as_false=False)
    o = opt("square")
    if o is not None:
        add(o.isNotNull(), (cat("rows") == cat("cols")) == o)
    for name, column in list(INT_RANGES.items()) + list(FLOAT_RANGES.items()):
        lo, hi = opt(f"{name}_lo"), opt(f"{name}_hi")
        # A range set with both ends open still rejects a null value.
        if lo is None and hi is None and opt(f"{name}_set") is None:
            continue
        lo = F.lit(None) if lo is None else lo
        hi = F.lit(None) if hi is None else hi
        add(lo.isNotNull() | hi.isNotNull(), in_range(cat(column), lo, hi, nan_passes=name in FLOAT_RANGES))
    for name in TEXT_OPTIONS:
        o = opt(name)
        if o is not None:
            add(o.isNotNull(), contains(cat(name), o))
    flag("cholesky", "cholesky_candidate", null_as_false=False)
    out = F.lit(True)
    for t in terms:
        out = out & t
    return out


@dataclass(frozen=True)
class FilterSpec:
    """A conjunctive matrix filter; unset fields match everything.

    Ranges are inclusive ``(lo, hi)`` pairs with either end None.  A null
    value never passes a set range, a NaN value passes any float range, and
    a reversed range passes nothing else.  Text options are case-folded
    substrings, so ``structure='symmetric'`` also matches ``unsymmetric``.
    """

    spd: bool | None = None
    posdef: bool | None = None
    square: bool | None = None
    rows: Range | None = None
    cols: Range | None = None
    nnz: Range | None = None
    field: str | None = None
    group: str | None = None
    name: str | None = None
    kind: str | None = None
    structure: str | None = None
    cond: Range | None = None
    norm: Range | None = None
    rank: Range | None = None
    null_dim: Range | None = None
    scc: Range | None = None
    dmperm_blocks: Range | None = None
    structural_rank: Range | None = None
    cholesky: bool | None = None

    def _option(self, key: str) -> Column | None:
        if key.endswith("_set") and key[: -len("_set")] in INT_RANGES | FLOAT_RANGES:
            return F.lit(True) if getattr(self, key[: -len("_set")]) is not None else None
        for suffix, idx in (("_lo", 0), ("_hi", 1)):
            if key.endswith(suffix) and key[: -len(suffix)] in INT_RANGES | FLOAT_RANGES:
                rng = getattr(self, key[: -len(suffix)])
                if rng is None or rng[idx] is None:
                    return None
                is_float = key[: -len(suffix)] in FLOAT_RANGES
                return F.lit(float(rng[idx]) if is_float else int(rng[idx]))
        value = getattr(self, key)
        if value is None or value == "":
            return None
        return F.lit(value)

    def to_column(self) -> Column:
        return predicate(F.col, self._option, table_form=False)

    def needs_pages(self) -> bool:
        """True when a page statistic is tested, so pages must be joined."""
        return any(getattr(self, n) is not None for n in PAGE_RANGES) or self.cholesky is not None

    def catalog_part(self) -> FilterSpec:
        """The options a catalog row alone can decide (used to prune first)."""
        keep = {f.name: getattr(self, f.name) for f in fields(self)}
        for n in PAGE_RANGES:
            keep[n] = None
        keep["cholesky"] = None
        return FilterSpec(**keep)
