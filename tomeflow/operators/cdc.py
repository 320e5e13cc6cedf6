"""Change data capture: decoding change feeds and applying them to tables.

Two feeds are handled:

* logical-decoding text lines ``table schema.name: OP: col[type]:value ...``
  (with ``old-key:`` / ``new-tuple:`` sections for updates), ordered by
  their ``HI/LO`` log position;
* JSON envelopes ``{"before", "after", "source": {"lsn", ...}, "op", "ts_ms"}``
  from a message bus, with NULL tombstones after deletes.

Applying changes keeps, per key, the change with the highest log position
(``max(struct(position, ...))``, combined map-side). A table state that
carries its own position is merged the same way, so re-applying a change,
receiving a duplicate, or receiving an older change late never alters the
result, and a deleted key is only revived by a newer change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.changes import lsn_key

# A token of a change line: a section marker, or ``name[type]:value`` where
# the value is a single-quoted string ('' stands for one quote) or a bare word.
TOKEN_PATTERN = r"old-key:|new-tuple:|[A-Za-z_][A-Za-z0-9_]*\[[^\]]*\]:(?:'(?:[^']|'')*'|\S+)"
OPERATION_PATTERN = r"^table [^:]+: (INSERT|UPDATE|DELETE):"


def table_prefix(table: str) -> str:
    return f"table {table}:"


def classify_changes(log: DataFrame, table: str) -> DataFrame:
    """Keep one table's change lines (BEGIN, COMMIT and other tables dropped).

    Adds ``operation``, ``change_hash`` (MD5 of the line) and ``lsn_key``.
    """
    lines = log.filter(F.col("data").startswith(table_prefix(table)))
    return lines.withColumns(
        {
            "operation": F.regexp_extract("data", OPERATION_PATTERN, 1),
            "change_hash": F.md5("data"),
            "lsn_key": lsn_key("lsn"),
        }
    )


def _decode_value(raw: Column) -> Column:
    quoted = raw.startswith("'")
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit("''"), F.lit("'"))
    return F.when(quoted, inner).when(raw == "null", F.lit(None)).otherwise(raw)


def _pairs_to_map(tokens: Column) -> Column:
    entries = F.transform(
        tokens,
        lambda t: F.struct(
            F.regexp_extract(t, r"^([A-Za-z_][A-Za-z0-9_]*)\[", 1).alias("k"),
            _decode_value(F.regexp_extract(t, r"^[^\[]*\[[^\]]*\]:(.*)$", 1)).alias("v"),
        ),
    )
    return F.map_from_entries(entries)


def change_images(changes: DataFrame) -> DataFrame:
    """Add ``old_row`` and ``new_row`` maps (column name to text value) to change lines.

    The line is tokenized first, so quoted values with spaces, colons or
    section-marker text never split a section. INSERT fills ``new_row``,
    DELETE ``old_row``, UPDATE ``new_row`` and, when present, ``old_row``.
    """
    tokens = F.regexp_extract_all(F.col("data"), F.lit(TOKEN_PATTERN), 0)
    # Parsed values sit behind a one-row generator: the optimizer may not
    # inline them into every later reference (or into pushed-down filters),
    # so each line is tokenized and mapped once.
    with_tokens = changes.select("*", F.inline(F.array(F.struct(tokens.alias("_tok")))))
    n = F.size("_tok")
    new_at = F.array_position("_tok", "new-tuple:")
    old_at = F.array_position("_tok", "old-key:")
    after_new = F.slice("_tok", (new_at + 1).cast("int"), (n - new_at).cast("int"))
    between = F.slice("_tok", (old_at + 1).cast("int"), (new_at - old_at - 1).cast("int"))
    empty = F.filter("_tok", lambda t: F.lit(False))
    op = F.col("operation")
    new_tokens = (
        F.when(op == "INSERT", F.col("_tok"))
        .when((op == "UPDATE") & (new_at > 0), F.when(n > new_at, after_new).otherwise(empty))
        .when(op == "UPDATE", F.col("_tok"))
        .otherwise(empty)
    )
    old_tokens = (
        F.when(op == "DELETE", F.col("_tok"))
        .when((op == "UPDATE") & (old_at > 0) & (new_at > old_at), between)
        .otherwise(empty)
    )
    maps = F.struct(_pairs_to_map(old_tokens).alias("old_row"), _pairs_to_map(new_tokens).alias("new_row"))
    return with_tokens.select(*changes.columns, F.inline(F.array(maps)))


def typed_value(row_map: str, name: str, sql_type: str) -> Column:
    """A typed value from an image map; unreadable text gives NULL."""
    return F.try_element_at(F.col(row_map), F.lit(name)).try_cast(sql_type)


def distinct_changes(lines: DataFrame, keys: Sequence[str] = ("slot_name", "lsn", "xid", "data")) -> DataFrame:
    """One row per distinct change line; a line read twice keeps its earliest ``captured_at``."""
    keys = list(keys)
    return lines.groupBy(*keys).agg(F.min("captured_at").alias("captured_at"))


def insert_ignore(target: DataFrame | None, rows: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column] = ()) -> DataFrame:
    """Rows of ``rows`` whose key is not in ``target`` (``ON CONFLICT DO NOTHING``).

    Duplicates inside ``rows`` keep the row with the smallest ``order``.
    The result is what an append must write.
    """
    keys = list(keys)
    if order:
        rest = [c for c in rows.columns if c not in keys]
        packed = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in rest])
        rows = rows.groupBy(*keys).agg(F.min(packed).alias("_r")).select(
            *keys, *[F.col(f"_r.{c}").alias(c) for c in rest]
        ).select(*rows.columns)
    else:
        rows = rows.dropDuplicates(keys)
    if target is None:
        return rows
    return rows.join(target.select(*keys), keys, "left_anti")


def latest_by_position(rows: DataFrame, key: str, position: str, tie: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the one with the highest ``position`` (then ``tie``)."""
    rest = [c for c in rows.columns if c != key]
    packed = F.struct(F.col(position).alias("_p"), *[F.col(t).alias(f"_t{i}") for i, t in enumerate(tie)],
                      *[F.col(c) for c in rest])
    return rows.groupBy(key).agg(F.max(packed).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in rest]
    ).select(*rows.columns)


def decode_envelopes(messages: DataFrame, image_schema: str) -> DataFrame:
    """Decode JSON change envelopes.

    NULL values (tombstones) and text that is not valid JSON are dropped;
    ``readable`` marks the rest. Adds ``env`` with ``before``, ``after``,
    ``source`` (``lsn``, ``ts_ms``), ``op`` and ``ts_ms``.
    """
    schema = (
        f"before struct<{image_schema}>, after struct<{image_schema}>, "
        "source struct<connector:string, table:string, lsn:bigint, ts_ms:bigint>, op string, ts_ms bigint"
    )
    valid = F.col("msg_value").isNotNull() & F.expr("try_parse_json(msg_value)").isNotNull()
    return messages.filter(valid).withColumn("env", F.from_json("msg_value", schema))


def unreadable_messages(messages: DataFrame) -> DataFrame:
    """Non-NULL message values that are not valid JSON, with their partition and offset."""
    bad = F.col("msg_value").isNotNull() & F.expr("try_parse_json(msg_value)").isNull()
    return messages.filter(bad)


def capture_changes(old: DataFrame, new: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """INSERT, UPDATE and DELETE events between two snapshots, with JSON images.

    A full outer join on the key; a pair is an UPDATE when any compared
    column differs with NULL equal to NULL. Images keep NULL fields.
    """
    compared = list(compared)
    o = old.select(F.col(key).alias("_ko"), *[F.col(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("_in_old"))
    n = new.select(F.col(key).alias("_kn"), *[F.col(c).alias(f"n_{c}") for c in compared], F.lit(True).alias("_in_new"))
    joined = o.join(n, F.col("_ko") == F.col("_kn"), "full_outer")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    op = (
        F.when(F.col("_in_old").isNull(), F.lit("INSERT"))
        .when(F.col("_in_new").isNull(), F.lit("DELETE"))
        .when(differs, F.lit("UPDATE"))
    )

    def image(prefix: str) -> Column:
        fields = [F.col(f"{prefix}_{c}").alias(c) for c in compared]
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    return joined.select(
        F.coalesce("_ko", "_kn").alias(key),
        op.alias("operation"),
        F.when(F.col("_in_old").isNotNull(), image("o")).alias("before_image"),
        F.when(F.col("_in_new").isNotNull(), image("n")).alias("after_image"),
    ).filter(F.col("operation").isNotNull())
