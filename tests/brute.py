"""Plain-Python versions of the jobs, row by row, used as test oracles."""

from __future__ import annotations

import math


def py_int(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def py_float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def parse_catalog_text(snapshot_id, content):
    """(rows, rejects, header) of one catalog file, as dict lists."""
    rows, rejects = [], []
    if content is None:
        return rows, rejects, None
    stripped = content.strip()
    if not stripped:
        return rows, rejects, None
    lines = stripped.split("\n")
    for k, line in enumerate(lines[2:], start=1):
        if not line.strip():
            continue
        parts = line.split(",")
        if len(parts) < 12:
            rejects.append((snapshot_id, k, line, "too_few_parts"))
            continue
        ints = [py_int(parts[i]) for i in range(2, 9)]
        floats = [py_float(parts[i]) for i in (9, 10)]
        extra = py_int(parts[12]) if len(parts) > 12 else 0
        if any(v is None for v in ints + floats) or extra is None:
            rejects.append((snapshot_id, k, line, "bad_number"))
            continue
        r, c, nnz, real, binary, nd, posdef = ints
        psym, nsym = floats
        symmetric = (not math.isnan(nsym)) and nsym >= 0.99
        rows.append(
            dict(
                snapshot_id=snapshot_id, matrix_id=k, group=parts[0], name=parts[1], rows=r,
                cols=c, nnz=nnz, real=real != 0, binary=binary != 0, complex=real == 0,
                is_nd=nd != 0, posdef=posdef != 0, posdef_raw=posdef, pattern_symmetry=psym,
                numerical_symmetry=nsym, kind=parts[11],
                pattern_entries=int(parts[12]) if len(parts) > 12 else nnz,
                symmetric=symmetric, spd=symmetric and posdef != 0 and real != 0 and r == c,
                field="real" if real else ("binary" if binary else "complex"),
                structure="symmetric" if symmetric else "unsymmetric",
            )
        )
    declared = py_int(lines[0])
    revision = lines[1].strip() if len(lines) > 1 else None
    header = dict(
        snapshot_id=snapshot_id, declared_count=declared, revision=revision or None,
        parsed_count=len(rows), count_matches=declared == len(rows),
    )
    return rows, rejects, header


def current_snapshots(files):
    """files: list of (snapshot_id, source, fetched_at, content) -> chosen ids."""
    best = {}
    for sid, source, fetched_at, content in files:
        rows, _, _ = parse_catalog_text(sid, content)
        if not rows:
            continue
        key = (fetched_at, sid)
        if source not in best or key > best[source]:
            best[source] = key
    return {v[1] for v in best.values()}


def parse_range_text(text, integer):
    """(lo, hi, error) by the Python rules of the range options."""
    if not text or text.strip() == "":
        return None, None, "invalid range"

    def end(t):
        v = float(t)
        if not math.isfinite(v):
            raise ValueError
        return int(v) if integer else v

    try:
        if ":" not in text:
            v = end(text)
            return v, v, None
        a, b = text.split(":", 1)
        if not a and not b:
            return None, None, "invalid range"
        lo = end(a) if a else None
        hi = end(b) if b else None
        return lo, hi, None
    except ValueError:
        return None, None, "invalid range"


def in_range(v, rng, nan_passes=False):
    if v is None:
        return False
    if nan_passes and isinstance(v, float) and math.isnan(v):
        return True
    lo, hi = rng
    return (lo is None or v >= lo) and (hi is None or v <= hi)


# Header label -> (column, type) of the detail-page statistics.
PAGE_FIELDS = [
    ("Structural Rank", "structural_rank", "int"), ("Structural Rank Full", "structural_rank_full", "bool"),
    ("Num Dmperm Blocks", "num_dmperm_blocks", "int"), ("Strongly Connect Components", "num_strong_components", "int"),
    ("Num Explicit Zeros", "num_explicit_zeros", "int"), ("Pattern Symmetry", "page_pattern_symmetry", "pct"),
    ("Numeric Symmetry", "page_numeric_symmetry", "pct"), ("Cholesky Candidate", "cholesky_candidate", "bool"),
    ("Positive Definite", "page_positive_definite", "bool"), ("Type", "rb_type", "str"),
    ("Matrix Norm", "matrix_norm", "float"), ("Minimum Singular Value", "min_singular_value", "float"),
    ("Condition Number", "condition_number", "float"), ("Rank", "numerical_rank", "int"),
    ("sprank(A)-rank(A)", "rank_deficiency", "int"), ("Null Space Dimension", "null_space_dim", "int"),
    ("Full Numerical Rank?", "full_numerical_rank", "bool"), ("Date", "date", "str"), ("Author", "author", "str"),
    ("Editor", "editor", "str"),
]


def page_pairs(html):
    """label -> value of one page, or None when the page nests tables."""
    from html.parser import HTMLParser

    labels = {f[0] for f in PAGE_FIELDS}

    class Pairs(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.tables, self.nested, self.out, self.row, self.cell = [], False, {}, None, None

        def handle_starttag(self, tag, attrs):
            if tag == "table":
                self.tables.append("table" in (dict(attrs).get("class") or "").split())
                self.nested = self.nested or len(self.tables) > 1
            elif self.tables == [True]:
                if tag == "tr":
                    self.row = {"th": None, "td": None}
                elif tag in ("th", "td") and self.row is not None and self.row[tag] is None and self.cell is None:
                    self.cell = (tag, [])

        def handle_endtag(self, tag):
            if tag == "table":
                if self.tables:
                    self.tables.pop()
            elif self.tables == [True]:
                if self.cell is not None and tag == self.cell[0]:
                    self.row[tag] = "".join(p.strip() for p in self.cell[1])
                    self.cell = None
                elif tag == "tr" and self.row is not None:
                    if self.row["th"] in labels and self.row["td"]:
                        self.out[self.row["th"]] = self.row["td"]
                    self.row = None

        def handle_data(self, data):
            if self.cell is not None:
                self.cell[1].append(data)

    p = Pairs()
    p.feed(html or "")
    p.close()
    return None if p.nested else p.out


def page_value(text, kind):
    """A page value typed by the Python rules of its field."""
    if kind == "int":
        return py_int(text.replace(",", ""))
    if kind == "float":
        return py_float(text)
    if kind == "pct":
        v = py_float(text.replace("%", ""))
        return None if v is None else v / 100
    if kind == "bool":
        return text.lower() in ("yes", "true", "1")
    return text
