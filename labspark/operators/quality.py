"""Declared constraints as bulk data-quality jobs.

Parquet tables enforce none of the declared constraints, so each is a job
here, driven by the specs in :mod:`labspark.schema`:

* NOT NULL columns (and list elements),
* unique and primary keys, single-column and composite, including keys that
  pair a column with each element of a list,
* foreign keys, from columns and from list elements,
* declared lengths, numeric ranges and text sizes,
* members of SET columns,
* values that only collate equal (case and accents ignored).

Each listing job returns one row per problem; an empty result means valid.
:func:`load_catalogue` applies all rules row by row to decide which tables
may be published.

Every check is an aggregate or a join on the checked key, so a table is
scanned once per rule family and nothing is collected except the final,
per-table summary that decides what to publish.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions import set_members
from labspark.schema import (
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    NON_NEGATIVE_COLUMNS,
    NOT_NULL,
    PRIMARY_KEYS,
    SET_COLUMNS,
    TEXT_COLUMNS,
    TEXT_MAX_BYTES,
    UNIQUE,
    UNSIGNED_BYTE_COLUMNS,
    ForeignKey,
)

BAD_VALUE_CHARS = 200

Tables = Mapping[str, DataFrame]


def _union_all(frames: Sequence[DataFrame], schema: str) -> DataFrame:
    if not frames:
        raise ValueError(f"no checks produced rows of {schema}")
    return reduce(lambda a, b: a.unionByName(b), frames)


def _split_spec(spec: str) -> tuple[str, str | None, bool]:
    """``col`` -> (col, None, False); ``col[]`` -> (col, None, True); ``col[].f`` -> (col, f, True)."""
    if "[]" not in spec:
        return spec, None, False
    base, _, rest = spec.partition("[]")
    return base, (rest.lstrip(".") or None), True


def key_parts(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows of key parts ``_k0, _k1, ...``; list parts give one row per element (at most one list).

    Columns named in ``keep`` are carried along unchanged.
    """
    lists = {_split_spec(c)[0] for c in columns if _split_spec(c)[2]}
    if len(lists) > 1:
        raise ValueError(f"a key may draw on one list column only: {columns}")
    scalar_parts = []
    element = None
    if lists:
        (base,) = lists
        df = df.select("*", F.explode(base).alias("_e"))
        element = F.col("_e")
    for i, spec in enumerate(columns):
        base, field, is_list = _split_spec(spec)
        if is_list:
            part = element if field is None else element[field]
        else:
            part = F.col(base)
        scalar_parts.append(part.alias(f"_k{i}"))
    return df.select(*keep, *scalar_parts)


def _key_text(n: int, null_text: str | None = None) -> Column:
    parts = [F.col(f"_k{i}").cast(T.StringType()) for i in range(n)]
    if null_text is not None:
        parts = [F.coalesce(p, F.lit(null_text)) for p in parts]
    return F.concat_ws("|", *parts)


def _any_null(n: int) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f"_k{i}").isNull() for i in range(n)])


# --- NOT NULL ------------------------------------------------------------------


def _null_count(spec: str) -> Column:
    base, field, is_list = _split_spec(spec)
    if not is_list:
        return F.count_if(F.col(base).isNull())
    if field is None:
        nulls = F.size(F.filter(base, lambda e: e.isNull()))
    else:
        nulls = F.size(F.filter(base, lambda e: e.isNull() | e[field].isNull()))
    return F.coalesce(F.sum(nulls), F.lit(0)).cast(T.LongType())


def not_null_violations(tables: Tables, spec: Mapping[str, Sequence[str]] = NOT_NULL) -> DataFrame:
    """Per declared NOT NULL column with NULLs: how many rows (or list elements) hold NULL."""
    frames = []
    for table, columns in spec.items():
        if table not in tables:
            continue
        counts = F.array(
            *[F.struct(F.lit(c).alias("column_name"), _null_count(c).alias("n_rows")) for c in columns]
        )
        frames.append(
            tables[table]
            .agg(counts.alias("_c"))
            .select(F.lit(table).alias("table_name"), F.inline("_c"))
        )
    return _union_all(frames, "not_null_violations").where(F.col("n_rows") > 0)


# --- unique and primary keys ---------------------------------------------------


def repeated_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values (parts ``_k*``, none NULL) held by more than one row or element, with counts."""
    n = len(columns)
    return (
        key_parts(df, columns)
        .where(~_any_null(n))
        .groupBy(*[f"_k{i}" for i in range(n)])
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def unique_violations(tables: Tables, spec: Mapping[str, Sequence[Sequence[str]]] = UNIQUE) -> DataFrame:
    """Values of declared unique keys held by more than one row; keys with a NULL part are exempt."""
    frames = []
    for table, keys in spec.items():
        if table not in tables:
            continue
        for columns in keys:
            frames.append(
                repeated_keys(tables[table], columns).select(
                    F.lit(table).alias("table_name"),
                    F.lit(",".join(columns)).alias("key_columns"),
                    _key_text(len(columns)).alias("key_value"),
                    "n_rows",
                )
            )
    return _union_all(frames, "unique_violations")


def primary_key_violations(tables: Tables, spec: Mapping[str, Sequence[str]] = PRIMARY_KEYS) -> DataFrame:
    """Primary key values that repeat ('repeated') or have a NULL part ('null')."""
    frames = []
    for table, columns in spec.items():
        if table not in tables:
            continue
        n = len(columns)
        parts = key_parts(tables[table], columns)
        repeated = (
            parts.where(~_any_null(n))
            .groupBy(*[f"_k{i}" for i in range(n)])
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(_key_text(n).alias("key_value"), F.lit("repeated").alias("problem"), "n_rows")
        )
        nulls = (
            parts.where(_any_null(n))
            .groupBy(_key_text(n, "NULL").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("key_value", F.lit("null").alias("problem"), "n_rows")
        )
        frames.append(
            repeated.unionByName(nulls).select(
                F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"),
                "key_value", "problem", "n_rows",
            )
        )
    return _union_all(frames, "primary_key_violations")


# --- foreign keys --------------------------------------------------------------


def _child_values(df: DataFrame, spec: str) -> DataFrame:
    return key_parts(df, [spec]).select(F.col("_k0").alias("value")).where(F.col("value").isNotNull())


def _parent_keys(tables: Tables, fk: ForeignKey) -> DataFrame:
    return tables[fk.parent_table].select(F.col(fk.parent_column).alias("value")).where(
        F.col("value").isNotNull()
    ).distinct()


def foreign_key_orphans(tables: Tables, keys: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Per reference and distinct child value that matches no parent key: how many rows hold it.

    Child values are counted per distinct value first, so only one row per
    value meets the anti-join with the parent keys.
    """
    frames = []
    for fk in keys:
        if fk.child_table not in tables or fk.parent_table not in tables:
            continue
        counted = _child_values(tables[fk.child_table], fk.child_column).groupBy("value").agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        frames.append(
            counted.join(_parent_keys(tables, fk), "value", "left_anti").select(
                F.lit(fk.child).alias("child"),
                F.lit(fk.parent).alias("parent"),
                F.col("value").cast(T.StringType()).alias("bad_value"),
                "n_rows",
            )
        )
    return _union_all(frames, "foreign_key_orphans")


# --- domains -------------------------------------------------------------------


def domain_rules() -> list[tuple[str, str, str, Column]]:
    """``(table, column, rule, predicate)`` for every declared length, range and size."""
    rules = []
    for limit, columns in LENGTH_LIMITS.items():
        for qualified in columns:
            table, column = qualified.split(".")
            rules.append((table, column, f"length_{limit}", F.char_length(column) > limit))
    for qualified in UNSIGNED_BYTE_COLUMNS:
        table, column = qualified.split(".")
        rules.append((table, column, "range_0_255", (F.col(column) < 0) | (F.col(column) > 255)))
    for qualified in NON_NEGATIVE_COLUMNS:
        table, column = qualified.split(".")
        rules.append((table, column, "negative", F.col(column) < 0))
    for qualified in TEXT_COLUMNS:
        table, column = qualified.split(".")
        rules.append((table, column, "text_bytes", F.octet_length(column) > TEXT_MAX_BYTES))
    return rules


def domain_violations(tables: Tables) -> DataFrame:
    """Per table, column, rule and distinct bad value (first 200 characters): rows holding it.

    All rules of a table are evaluated in one pass over it: each row yields
    one slot per rule, holding the hit or NULL; the slots are exploded, the
    NULLs dropped and the hits counted.
    """
    by_table: dict[str, list[tuple[str, str, Column]]] = {}
    for table, column, rule, predicate in domain_rules():
        by_table.setdefault(table, []).append((column, rule, predicate))
    frames = []
    for table, rules in by_table.items():
        if table not in tables:
            continue
        hits = F.array(
            *[
                F.when(
                    F.coalesce(predicate, F.lit(False)),
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.substring(F.col(column).cast(T.StringType()), 1, BAD_VALUE_CHARS).alias("bad_value"),
                    ),
                )
                for column, rule, predicate in rules
            ]
        )
        frames.append(
            tables[table]
            .select(F.explode(hits).alias("h"))
            .where(F.col("h").isNotNull())
            .groupBy("h.column_name", "h.rule", "h.bad_value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "rule", "bad_value", "n_rows")
        )
    return _union_all(frames, "domain_violations")


# --- SET members ---------------------------------------------------------------


def _bad_members(column: str, allowed: Sequence[str]) -> Column:
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    return F.array_except(F.array_distinct(set_members(column)), allowed_arr)


def set_member_violations(tables: Tables, spec: Mapping[str, Sequence[str]] = SET_COLUMNS) -> DataFrame:
    """Per SET column and undeclared member: how many rows hold it."""
    frames = []
    for qualified, allowed in spec.items():
        table, column = qualified.split(".")
        if table not in tables:
            continue
        frames.append(
            tables[table]
            .select(F.explode(_bad_members(column, allowed)).alias("bad_member"))
            .groupBy("bad_member")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_member", "n_rows")
        )
    return _union_all(frames, "set_member_violations")


# --- collation -----------------------------------------------------------------

COLLATED_COLUMNS = (
    "cities.name",
    "lab_clients.name",
    "lab_clients.citi",
    "analyzers.citi",
    "lab_tests.test_key",
    "test_sets.keycode",
    "services.code",
    "order_lines.order_service",
    "test_results.text_value",
)


def fold_text(value: str) -> str:
    """Full case folding after removing combining marks from the canonical decomposition."""
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return stripped.casefold()


@F.pandas_udf(T.StringType())
def folded(values: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text` over an Arrow batch of distinct values."""
    return values.map(lambda v: None if v is None else fold_text(v))


def collated_key_collisions(tables: Tables, columns: Sequence[str] = COLLATED_COLUMNS) -> DataFrame:
    """Distinct values that become equal once case and accents are ignored.

    Values are counted per distinct value first (a partial aggregate), and
    the distinct values of all columns are folded together, so the Python
    folding runs once per distinct value, in one stage, not once per row.
    """
    counted = []
    for qualified in columns:
        table, column = qualified.split(".")
        if table not in tables:
            continue
        counted.append(
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n")
        )
    return (
        _union_all(counted, "collated_key_collisions")
        .withColumn("folded", folded("value"))
        .groupBy("table_name", "column_name", "folded")
        .agg(F.array_sort(F.collect_list("value")).alias("variants"), F.sum("n").cast(T.LongType()).alias("n_rows"))
        .where(F.size("variants") >= 2)
    )


def collate_keys(df: DataFrame, columns: Sequence[str], collation: str = "UNICODE_CI_AI") -> DataFrame:
    """``df`` with the given string columns compared case- and accent-insensitively from now on."""
    return df.withColumns({c: F.collate(F.col(c), collation) for c in columns})


# --- row-level verdicts for loading --------------------------------------------


def _null_or_null_field(field: str):
    return lambda e: e.isNull() | e[field].isNull()


def _row_not_null(table: str) -> Column:
    checks = []
    for spec in NOT_NULL.get(table, ()):
        base, field, is_list = _split_spec(spec)
        if not is_list:
            checks.append(F.col(base).isNull())
        elif field is None:
            checks.append(F.exists(base, lambda e: e.isNull()))
        else:
            checks.append(F.exists(base, _null_or_null_field(field)))
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def _row_domains(table: str) -> Column:
    checks = [p for t, _, _, p in domain_rules() if t == table]
    for qualified, allowed in SET_COLUMNS.items():
        t, column = qualified.split(".")
        if t == table:
            checks.append(F.size(_bad_members(column, allowed)) > 0)
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def _is_list_spec(columns: Sequence[str]) -> bool:
    return any(_split_spec(c)[2] for c in columns)


def row_verdicts(tables: Tables, table: str) -> DataFrame:
    """``tables[table]`` with a boolean ``_bad``: the row appears in at least one violation.

    Scalar keys are checked by joining the rows to their repeated key values
    and to the parent keys.  Checks on list elements explode the elements
    with a row key and join them the same way.  The row key is two
    independent hashes of the whole row (96 bits), so it is the same however
    often the table is read; identical rows share it, which is harmless
    because identical rows break exactly the same constraints.
    """
    df = tables[table]
    checks = [_row_not_null(table), _row_domains(table)]
    flags: list[str] = []

    key_sets = [(cols, False) for cols in UNIQUE.get(table, ())]
    if table in PRIMARY_KEYS:
        key_sets.append((PRIMARY_KEYS[table], True))
    fks = [k for k in FOREIGN_KEYS if k.child_table == table and k.parent_table in tables]
    element_keys = [(c, p) for c, p in key_sets if _is_list_spec(c)]
    element_fks = [k for k in fks if _is_list_spec([k.child_column])]

    if element_keys or element_fks:
        row = [F.col(c) for c in df.columns]
        df = df.withColumn("_rid", F.struct(F.xxhash64(*row).alias("a"), F.hash(*row).alias("b")))
        hits = []
        for columns, is_primary in element_keys:
            n = len(columns)
            parts = key_parts(df, columns, keep=["_rid"])
            rep = repeated_keys(df, columns).select(*[f"_k{i}" for i in range(n)])
            hits.append(parts.join(rep, [f"_k{i}" for i in range(n)], "inner").select("_rid"))
            if is_primary:
                hits.append(parts.where(_any_null(n)).select("_rid"))
        for fk in element_fks:
            values = key_parts(df, [fk.child_column], keep=["_rid"]).where(F.col("_k0").isNotNull())
            parents = _parent_keys(tables, fk).withColumnRenamed("value", "_k0")
            hits.append(values.join(parents, "_k0", "left_anti").select("_rid"))
        bad_rows = reduce(lambda a, b: a.unionByName(b), hits).distinct().withColumn("_elem_bad", F.lit(True))
        df = df.join(bad_rows, "_rid", "left")
        flags.append("_elem_bad")

    for i, (columns, is_primary) in enumerate(key_sets):
        if _is_list_spec(columns):
            continue
        name = f"_rep{i}"
        marks = repeated_keys(df, columns).select(
            *[F.col(f"_k{j}").alias(c) for j, c in enumerate(columns)]
        ).withColumn(name, F.lit(True))
        df = df.join(marks, list(columns), "left")
        flags.append(name)
        if is_primary:
            checks.append(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))

    for j, fk in enumerate(fks):
        if _is_list_spec([fk.child_column]):
            continue
        name = f"_fk{j}"
        parents = _parent_keys(tables, fk).select(F.col("value").alias(f"_pv{j}")).withColumn(name, F.lit(True))
        df = df.join(parents, F.col(fk.child_column) == F.col(f"_pv{j}"), "left").drop(f"_pv{j}")
        checks.append(F.col(fk.child_column).isNotNull() & F.col(name).isNull())

    bad = reduce(lambda a, b: a | b, checks + [F.coalesce(F.col(f), F.lit(False)) for f in flags])
    return df.withColumn("_bad", F.coalesce(bad, F.lit(False)))


def table_verdicts(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Per table: rows read, rows in at least one violation, and whether the table is clean."""
    frames = [
        row_verdicts(tables, name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if("_bad").alias("violating_rows"),
        )
        for name in names
    ]
    return _union_all(frames, "table_verdicts").withColumn("accepted", F.col("violating_rows") == 0)


# --- reference SQL (DuckDB, tables registered as views under their names) ----
# Each statement is spelled out from the same declared specs, one SELECT per rule.


def _sql_values(table: str, spec: str) -> str:
    base, field, is_list = _split_spec(spec)
    if not is_list:
        return f"SELECT {base} AS v FROM {table}"
    element = "e" if field is None else f"e.{field}"
    return f"SELECT {element} AS v FROM (SELECT unnest({base}) AS e FROM {table})"


def _sql_key_rows(table: str, columns: Sequence[str]) -> str:
    lists = {_split_spec(c)[0] for c in columns if _split_spec(c)[2]}
    parts = []
    for i, spec in enumerate(columns):
        base, field, is_list = _split_spec(spec)
        parts.append(f"{('e' if field is None else 'e.' + field) if is_list else base} AS k{i}")
    source = f"(SELECT *, unnest({next(iter(lists))}) AS e FROM {table})" if lists else table
    return f"SELECT {', '.join(parts)} FROM {source}"


def _sql_key_text(n: int, null_text: bool = False) -> str:
    parts = [f"coalesce(CAST(k{i} AS VARCHAR), 'NULL')" if null_text else f"CAST(k{i} AS VARCHAR)" for i in range(n)]
    return " || '|' || ".join(parts)


def _not_null_sql() -> str:
    selects = []
    for table, columns in NOT_NULL.items():
        for spec in columns:
            base, field, is_list = _split_spec(spec)
            if not is_list:
                count = f"count(*) FILTER (WHERE {base} IS NULL)"
            elif field is None:
                count = f"coalesce(sum(len(list_filter({base}, lambda x: x IS NULL))), 0)"
            else:
                count = f"coalesce(sum(len(list_filter({base}, lambda x: x IS NULL OR x.{field} IS NULL))), 0)"
            selects.append(
                f"SELECT '{table}' AS table_name, '{spec}' AS column_name, CAST({count} AS BIGINT) AS n_rows FROM {table}"
            )
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(selects) + "\n) WHERE n_rows > 0"


def _unique_sql() -> str:
    selects = []
    for table, keys in UNIQUE.items():
        for columns in keys:
            n = len(columns)
            not_null = " AND ".join(f"k{i} IS NOT NULL" for i in range(n))
            group = ", ".join(f"k{i}" for i in range(n))
            selects.append(
                f"SELECT '{table}' AS table_name, '{','.join(columns)}' AS key_columns, "
                f"{_sql_key_text(n)} AS key_value, count(*) AS n_rows "
                f"FROM ({_sql_key_rows(table, columns)}) WHERE {not_null} GROUP BY {group} HAVING count(*) > 1"
            )
    return "\nUNION ALL ".join(selects)


def _primary_key_sql() -> str:
    selects = []
    for table, columns in PRIMARY_KEYS.items():
        n = len(columns)
        any_null = " OR ".join(f"k{i} IS NULL" for i in range(n))
        group = ", ".join(f"k{i}" for i in range(n))
        rows = _sql_key_rows(table, columns)
        head = f"SELECT '{table}' AS table_name, '{','.join(columns)}' AS key_columns"
        selects.append(
            f"{head}, {_sql_key_text(n)} AS key_value, 'repeated' AS problem, count(*) AS n_rows "
            f"FROM ({rows}) WHERE NOT ({any_null}) GROUP BY {group} HAVING count(*) > 1"
        )
        selects.append(
            f"{head}, {_sql_key_text(n, True)} AS key_value, 'null' AS problem, count(*) AS n_rows "
            f"FROM ({rows}) WHERE {any_null} GROUP BY 3"
        )
    return "\nUNION ALL ".join(selects)


def _foreign_key_sql() -> str:
    selects = []
    for fk in FOREIGN_KEYS:
        selects.append(
            f"SELECT '{fk.child}' AS child, '{fk.parent}' AS parent, CAST(v AS VARCHAR) AS bad_value, count(*) AS n_rows "
            f"FROM ({_sql_values(fk.child_table, fk.child_column)}) c WHERE v IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {fk.parent_table} p WHERE p.{fk.parent_column} = c.v) GROUP BY v"
        )
    return "\nUNION ALL ".join(selects)


def _domain_sql() -> str:
    predicates = []
    for limit, columns in LENGTH_LIMITS.items():
        predicates += [(q, f"length_{limit}", f"length({{c}}) > {limit}") for q in columns]
    predicates += [(q, "range_0_255", "({c} < 0 OR {c} > 255)") for q in UNSIGNED_BYTE_COLUMNS]
    predicates += [(q, "negative", "{c} < 0") for q in NON_NEGATIVE_COLUMNS]
    predicates += [(q, "text_bytes", f"strlen({{c}}) > {TEXT_MAX_BYTES}") for q in TEXT_COLUMNS]
    selects = []
    for qualified, rule, predicate in predicates:
        table, column = qualified.split(".")
        selects.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"substring(CAST({column} AS VARCHAR), 1, {BAD_VALUE_CHARS}) AS bad_value, count(*) AS n_rows "
            f"FROM {table} WHERE {predicate.format(c=column)} GROUP BY 4"
        )
    return "\nUNION ALL ".join(selects)


def _set_member_sql() -> str:
    selects = []
    for qualified, allowed in SET_COLUMNS.items():
        table, column = qualified.split(".")
        allowed_list = ", ".join(f"'{a}'" for a in allowed)
        selects.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, m AS bad_member, count(*) AS n_rows FROM ("
            f"SELECT unnest(list_distinct(CASE WHEN {column} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({column}, ',') END)) AS m FROM {table}) WHERE m NOT IN ({allowed_list}) GROUP BY m"
        )
    return "\nUNION ALL ".join(selects)


NOT_NULL_VIOLATIONS_SQL = _not_null_sql()
UNIQUE_VIOLATIONS_SQL = _unique_sql()
PRIMARY_KEY_VIOLATIONS_SQL = _primary_key_sql()
FOREIGN_KEY_ORPHANS_SQL = _foreign_key_sql()
DOMAIN_VIOLATIONS_SQL = _domain_sql()
SET_MEMBER_VIOLATIONS_SQL = _set_member_sql()
