"""Change-capture jobs: from the decoded log and the message bus to bronze and silver.

Order changes arrive as logical-decoding text lines of one replication slot
(``change_log``); customer changes as JSON envelopes from a message bus
(``cdc_messages``). The jobs here classify, parse and deduplicate them,
append them to bronze idempotently, keep consumer offsets, and maintain
silver tables in which the change with the highest log position wins per
key and deletes are soft.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.changes import lsn_key
from ..operators import cdc
from ..operators.relational import latest_per_key
from ..session import scratch_path
from ..sources.kept import KeptTables
from ..sources.tables import path_exists, read_table

ORDERS_TABLE = "shop.orders_source"
DEFAULT_CONSUMER = "orders_silver_loader"

CUSTOMER_IMAGE = (
    "id bigint, customer_name string, email string, status string, created_at string, updated_at string"
)

SILVER_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "amount", "created_at", "updated_at",
    "source_lsn", "is_deleted", "deleted_at",
]

# Reference statement fragments for the orders_source lines.
_ORDER_LINES_SQL = """
WITH d AS (
  SELECT slot_name, lsn, xid, data, min(captured_at) AS captured_at
  FROM change_log WHERE starts_with(data, 'table shop.orders_source:')
  GROUP BY slot_name, lsn, xid, data
),
p AS (
  SELECT *, regexp_extract(data, '^table [^:]+: (INSERT|UPDATE|DELETE):', 1) AS operation,
         CAST(('0x' || split_part(lsn, '/', 1))::UBIGINT * 4294967296 + ('0x' || split_part(lsn, '/', 2))::UBIGINT AS BIGINT) AS lsn_key,
         CASE WHEN position(' new-tuple: ' IN data) > 0 THEN split_part(data, ' new-tuple: ', 2)
              WHEN data LIKE '%: DELETE: %' THEN NULL
              ELSE regexp_replace(data, '^table [^:]+: (INSERT|UPDATE): ', '') END AS new_part,
         CASE WHEN data LIKE '%: DELETE: %' THEN regexp_replace(data, '^table [^:]+: DELETE: ', '')
              WHEN position(' new-tuple: ' IN data) > 0
                THEN regexp_replace(split_part(data, ' new-tuple: ', 1), '^table [^:]+: UPDATE: old-key: ', '')
              END AS old_part
  FROM d
)"""


def _field_sql(part: str, name: str, cast: str) -> str:
    value = f"regexp_extract({part}, '{name}\\[[^\\]]*\\]:(''[^'']*''|\\S+)', 1)"
    unq = f"CASE WHEN {value} = 'null' THEN NULL ELSE trim({value}, '''') END"
    return f"TRY_CAST({unq} AS {cast})"


# ------------------------------------------------------------------ parsing

def order_change_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``shop.orders_source`` change lines, classified, with earliest capture time."""
    log = read_table(spark, folder, "change_log")
    return cdc.classify_changes(cdc.distinct_changes(log), ORDERS_TABLE)


def typed_order_changes(lines: DataFrame) -> DataFrame:
    """Typed old and new images of classified order change lines."""
    imgs = cdc.change_images(lines)
    return imgs.select(
        "*",
        cdc.typed_value("old_row", "order_id", "bigint").alias("old_order_id"),
        cdc.typed_value("old_row", "customer_id", "bigint").alias("old_customer_id"),
        cdc.typed_value("old_row", "order_status", "string").alias("old_order_status"),
        cdc.typed_value("old_row", "amount", "decimal(12,2)").alias("old_amount"),
        cdc.typed_value("old_row", "created_at", "timestamp").alias("old_created_at"),
        cdc.typed_value("old_row", "updated_at", "timestamp").alias("old_updated_at"),
        cdc.typed_value("new_row", "order_id", "bigint").alias("new_order_id"),
        cdc.typed_value("new_row", "customer_id", "bigint").alias("new_customer_id"),
        cdc.typed_value("new_row", "order_status", "string").alias("new_order_status"),
        cdc.typed_value("new_row", "amount", "decimal(12,2)").alias("new_amount"),
        cdc.typed_value("new_row", "created_at", "timestamp").alias("new_created_at"),
        cdc.typed_value("new_row", "updated_at", "timestamp").alias("new_updated_at"),
    ).drop("old_row", "new_row")


def parse_change_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed before and after columns of each distinct ``orders_source`` change line."""
    log = read_table(spark, folder, "change_log")
    lines = cdc.classify_changes(cdc.distinct_changes(log, ("lsn", "xid", "data")), ORDERS_TABLE)
    typed = typed_order_changes(lines)
    return typed.select(
        "lsn", "xid", "operation",
        "old_order_id", "old_order_status", "old_amount",
        "new_order_id", "new_customer_id", "new_order_status", "new_amount", "new_created_at", "new_updated_at",
    )


PARSE_CHANGE_TEXT_SQL = _ORDER_LINES_SQL.replace(
    "SELECT slot_name, lsn, xid, data, min(captured_at) AS captured_at", "SELECT lsn, xid, data"
).replace("GROUP BY slot_name, lsn, xid, data", "GROUP BY lsn, xid, data") + f"""
SELECT lsn, xid, operation,
       {_field_sql('old_part', 'order_id', 'BIGINT')} AS old_order_id,
       {_field_sql('old_part', 'order_status', 'VARCHAR')} AS old_order_status,
       {_field_sql('old_part', 'amount', 'DECIMAL(12,2)')} AS old_amount,
       {_field_sql('new_part', 'order_id', 'BIGINT')} AS new_order_id,
       {_field_sql('new_part', 'customer_id', 'BIGINT')} AS new_customer_id,
       {_field_sql('new_part', 'order_status', 'VARCHAR')} AS new_order_status,
       {_field_sql('new_part', 'amount', 'DECIMAL(12,2)')} AS new_amount,
       {_field_sql('new_part', 'created_at', 'TIMESTAMPTZ')} AS new_created_at,
       {_field_sql('new_part', 'updated_at', 'TIMESTAMPTZ')} AS new_updated_at
FROM p
"""


# ------------------------------------------------------------------- bronze

BRONZE_KEYS = ["source_slot", "source_lsn", "source_xid", "change_hash"]


def bronze_rows(changes: DataFrame) -> DataFrame:
    """Bronze change rows from classified change lines (not yet deduplicated)."""
    oid_new = F.regexp_extract("data", r"new-tuple: .*?order_id\[bigint\]:(\d+)", 1)
    oid_any = F.regexp_extract("data", r"order_id\[bigint\]:(\d+)", 1)
    order_id = F.when(oid_new != "", oid_new).otherwise(oid_any).try_cast("bigint")
    return changes.select(
        F.col("slot_name").alias("source_slot"),
        F.col("lsn").alias("source_lsn"),
        "lsn_key",
        F.col("xid").alias("source_xid"),
        "operation",
        order_id.alias("order_id"),
        F.col("data").alias("raw_change"),
        "change_hash",
        "captured_at",
    )


def new_bronze_rows(existing: DataFrame | None, log: DataFrame) -> DataFrame:
    """Order change rows of ``log`` not yet in bronze; a line read twice lands once
    with its earliest capture time."""
    rows = bronze_rows(cdc.classify_changes(log, ORDERS_TABLE))
    return cdc.insert_ignore(existing, rows, BRONZE_KEYS, order=["captured_at"])


def append_to_bronze(spark: SparkSession, bronze_path: str, log: DataFrame) -> int:
    """Append the log's new order changes to the bronze folder; returns rows written.

    Re-running on the same log writes nothing, because rows already stored
    are anti-joined away first.
    """
    existing = spark.read.parquet(bronze_path) if path_exists(spark, bronze_path) else None
    rows = new_bronze_rows(existing, log).checkpoint(eager=True)
    n = rows.count()
    if n or existing is None:
        rows.write.mode("append").parquet(bronze_path)
    return n


def commit_offsets(bronze: DataFrame, consumer_name: str, offsets: DataFrame | None = None) -> DataFrame:
    """Highest consumed log position per slot, upserted into ``offsets``.

    The position only moves forward: a stored offset ahead of the new one
    is kept.
    """
    best = bronze.groupBy(F.col("source_slot").alias("slot_name")).agg(
        F.max(F.struct("lsn_key", F.col("source_lsn").alias("last_lsn"), F.col("source_xid").alias("last_xid"))).alias("b")
    ).select(
        F.lit(consumer_name).alias("consumer_name"), "slot_name",
        F.col("b.last_lsn").alias("last_lsn"), F.col("b.last_xid").alias("last_xid"),
    )
    if offsets is None:
        return best
    both = offsets.select(*best.columns).unionByName(best).withColumn("_k", lsn_key("last_lsn"))
    merged = both.groupBy("consumer_name", "slot_name").agg(
        F.max(F.struct("_k", "last_lsn", "last_xid")).alias("b")
    )
    return merged.select("consumer_name", "slot_name", F.col("b.last_lsn").alias("last_lsn"),
                         F.col("b.last_xid").alias("last_xid"))


def change_log_to_bronze(spark: SparkSession, folder: str, bronze_path: str | None = None) -> DataFrame:
    """Append the log's order changes to a bronze folder once and return bronze.

    Also records the consumed position per slot next to bronze
    (``<bronze>_offsets``), written after the data.
    """
    bronze_path = bronze_path or scratch_path(spark, "bronze_orders")
    log = read_table(spark, folder, "change_log")
    append_to_bronze(spark, bronze_path, log)
    bronze = spark.read.parquet(bronze_path)
    offsets_path = bronze_path.rstrip("/") + "_offsets"
    stored = spark.read.parquet(offsets_path) if path_exists(spark, offsets_path) else None
    commit_offsets(bronze, DEFAULT_CONSUMER, stored).checkpoint(eager=True).write.mode("overwrite").parquet(offsets_path)
    return bronze


CHANGE_LOG_TO_BRONZE_SQL = _ORDER_LINES_SQL + """
SELECT slot_name AS source_slot, lsn AS source_lsn, lsn_key, xid AS source_xid, operation,
       CAST(CASE WHEN position(' new-tuple: ' IN data) > 0
                 THEN regexp_extract(split_part(data, ' new-tuple: ', 2), 'order_id\\[bigint\\]:(\\d+)', 1)
                 ELSE regexp_extract(data, 'order_id\\[bigint\\]:(\\d+)', 1) END AS BIGINT) AS order_id,
       data AS raw_change, md5(data) AS change_hash, captured_at
FROM p
"""


def commit_cdc_offsets(spark: SparkSession, folder: str, consumer_name: str = DEFAULT_CONSUMER, out: str | None = None) -> DataFrame:
    """Take the log's new order changes into a kept bronze table and record how far each slot was read.

    Bronze and offsets under ``out`` change in one step, so neither is ahead of the other.
    """
    change = KeptTables(spark, out or scratch_path(spark, "consumed-changes")).change()
    log = read_table(spark, folder, "change_log")
    added = change.append("bronze_orders", new_bronze_rows(change.read("bronze_orders"), log))
    stored = change.read("offsets")
    if stored is None or not added.isEmpty():
        change.replace("offsets", commit_offsets(added, consumer_name, stored))
    return change.commit().read("offsets")


COMMIT_CDC_OFFSETS_SQL = _ORDER_LINES_SQL + f"""
SELECT '{DEFAULT_CONSUMER}' AS consumer_name, slot_name, arg_max(lsn, lsn_key) AS last_lsn,
       arg_max(xid, lsn_key) AS last_xid
FROM p GROUP BY slot_name
"""


def changes_since(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Lines after the stored position of their slot (all lines of a slot without one).

    ``offsets`` has one row per slot, so it is small by construction and
    broadcast.
    """
    stored = offsets.select(F.col("slot_name").alias("_slot"), lsn_key("last_lsn").alias("_from"))
    joined = lines.join(F.broadcast(stored), F.col("slot_name") == F.col("_slot"), "left")
    return joined.filter(F.col("_from").isNull() | (lsn_key("lsn") > F.col("_from"))).drop("_slot", "_from")


def changes_since_offset(spark: SparkSession, folder: str, positions: dict[str, str] | None = None) -> DataFrame:
    """Distinct order change lines after a stored position per slot, for a resumed consumer."""
    log = read_table(spark, folder, "change_log")
    lines = log.filter(F.col("data").startswith(cdc.table_prefix(ORDERS_TABLE))).select(
        "slot_name", "lsn", "xid", "data"
    ).distinct()
    offsets = spark.createDataFrame(list((positions or {}).items()), "slot_name string, last_lsn string")
    return changes_since(lines, offsets)


CHANGES_SINCE_OFFSET_SQL = """
SELECT DISTINCT slot_name, lsn, xid, data FROM change_log
WHERE starts_with(data, 'table shop.orders_source:')
"""


def apply_retention(spark: SparkSession, folder: str, as_of=None, days: int = 90) -> DataFrame:
    """Change lines captured within ``days`` of ``as_of`` (default: the newest capture)."""
    log = read_table(spark, folder, "change_log")
    start = (F.lit(as_of).cast("timestamp") if as_of is not None else log.agg(F.max("captured_at")).scalar())
    return log.filter(F.col("captured_at") >= start - F.expr(f"INTERVAL {int(days)} DAYS"))


APPLY_RETENTION_SQL = """
SELECT slot_name, lsn, xid, data, captured_at FROM change_log
WHERE timezone('UTC', captured_at) >= (SELECT timezone('UTC', max(captured_at)) FROM change_log) - INTERVAL 90 DAYS
"""


# ------------------------------------------------------------ silver orders

def order_change_events(lines: DataFrame) -> DataFrame:
    """Silver-shaped candidate rows, one per change line, with ``lsn_key``."""
    typed = typed_order_changes(lines)
    is_delete = F.col("operation") == "DELETE"

    def pick(name: str) -> Column:
        return F.when(is_delete, F.col(f"old_{name}")).otherwise(F.col(f"new_{name}"))

    return typed.select(
        F.coalesce(pick("order_id"), F.col("old_order_id")).alias("order_id"),
        pick("customer_id").alias("customer_id"),
        pick("order_status").alias("order_status"),
        pick("amount").alias("amount"),
        pick("created_at").alias("created_at"),
        pick("updated_at").alias("updated_at"),
        F.col("lsn").alias("source_lsn"),
        is_delete.alias("is_deleted"),
        F.when(is_delete, F.col("captured_at")).alias("deleted_at"),
        "lsn_key",
        F.col("data").alias("_line"),
    ).filter(F.col("order_id").isNotNull())


def merge_order_changes(silver: DataFrame | None, events: DataFrame) -> DataFrame:
    """Silver orders after applying change events: highest log position per key wins.

    The current silver rows take part with their own position, so applying
    the same events again, duplicates, or late older events leave the
    table unchanged.
    """
    cand = events.select(*SILVER_ORDER_COLUMNS, "lsn_key", "_line")
    if silver is not None:
        cur = silver.select(*SILVER_ORDER_COLUMNS).withColumns(
            {"lsn_key": lsn_key("source_lsn"), "_line": F.lit(None).cast("string")}
        )
        cand = cur.unionByName(cand)
    # The same change read twice has one position; its earliest capture is the deletion time.
    cand = cand.withColumn("_first_capture", -F.coalesce(F.unix_micros("deleted_at"), F.lit(0)))
    best = cdc.latest_by_position(cand, "order_id", "lsn_key", tie=["_first_capture", "_line"])
    return best.select(*SILVER_ORDER_COLUMNS)


def apply_order_changes_to_silver(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the change log into the kept silver orders under ``out``; deletes are soft deletes."""
    change = KeptTables(spark, out or scratch_path(spark, "silver-orders")).change()
    change.replace("orders", merge_order_changes(change.read("orders"), order_change_events(order_change_lines(spark, folder))))
    return change.commit().read("orders")


APPLY_ORDER_CHANGES_TO_SILVER_SQL = _ORDER_LINES_SQL + f"""
, e AS (
  SELECT *,
         CASE WHEN operation = 'DELETE' THEN old_part ELSE new_part END AS img,
         row_number() OVER (PARTITION BY CASE WHEN operation = 'DELETE' THEN {_field_sql('old_part', 'order_id', 'BIGINT')}
                                              ELSE {_field_sql('new_part', 'order_id', 'BIGINT')} END
                            ORDER BY lsn_key DESC, data DESC) AS rn
  FROM p
)
SELECT {_field_sql('img', 'order_id', 'BIGINT')} AS order_id,
       {_field_sql('img', 'customer_id', 'BIGINT')} AS customer_id,
       {_field_sql('img', 'order_status', 'VARCHAR')} AS order_status,
       {_field_sql('img', 'amount', 'DECIMAL(12,2)')} AS amount,
       {_field_sql('img', 'created_at', 'TIMESTAMPTZ')} AS created_at,
       {_field_sql('img', 'updated_at', 'TIMESTAMPTZ')} AS updated_at,
       lsn AS source_lsn, operation = 'DELETE' AS is_deleted,
       CASE WHEN operation = 'DELETE' THEN captured_at END AS deleted_at
FROM e WHERE rn = 1 AND {_field_sql('img', 'order_id', 'BIGINT')} IS NOT NULL
"""


# --------------------------------------------------------- customer messages

OPERATIONS = {"r": "SNAPSHOT", "c": "INSERT", "u": "UPDATE", "d": "DELETE"}


def customer_change_rows(messages: DataFrame) -> DataFrame:
    """Decoded customer change rows, one per (topic, partition, offset)."""
    unique = messages.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    env = cdc.decode_envelopes(unique, CUSTOMER_IMAGE)
    op = F.col("env.op")
    image = F.when(op == "d", F.col("env.before")).otherwise(F.col("env.after"))
    op_name = F.try_element_at(F.create_map(*[F.lit(x) for kv in OPERATIONS.items() for x in kv]), op)
    return env.select(
        "kafka_partition",
        "kafka_offset",
        op_name.alias("operation"),
        image["id"].alias("customer_id"),
        image["customer_name"].alias("customer_name"),
        image["email"].alias("email"),
        image["status"].alias("status"),
        image["created_at"].try_cast("timestamp").alias("created_at"),
        image["updated_at"].try_cast("timestamp").alias("updated_at"),
        F.col("env.source.lsn").alias("source_lsn"),
        F.col("env.ts_ms").alias("event_ms"),
    )


def decode_customer_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Customer change rows from the message bus; tombstones and unreadable text left out."""
    return customer_change_rows(read_table(spark, folder, "cdc_messages"))


def unreadable_customer_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that could not be decoded, with partition and offset, for the error log."""
    return cdc.unreadable_messages(read_table(spark, folder, "cdc_messages")).select(
        "topic", "kafka_partition", "kafka_offset", "msg_value", "received_at"
    )


_DECODE_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM cdc_messages
  WHERE msg_value IS NOT NULL AND json_valid(msg_value)
),
j AS (
  SELECT kafka_partition, kafka_offset, msg_value->>'$.op' AS op,
         CASE WHEN msg_value->>'$.op' = 'd' THEN msg_value->'$.before' ELSE msg_value->'$.after' END AS img,
         CAST(msg_value->>'$.source.lsn' AS BIGINT) AS source_lsn, CAST(msg_value->>'$.ts_ms' AS BIGINT) AS event_ms
  FROM m
),
r AS (
  SELECT kafka_partition, kafka_offset,
         CASE op WHEN 'r' THEN 'SNAPSHOT' WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' END AS operation,
         CAST(img->>'$.id' AS BIGINT) AS customer_id, img->>'$.customer_name' AS customer_name,
         img->>'$.email' AS email, img->>'$.status' AS status,
         TRY_CAST(img->>'$.created_at' AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(img->>'$.updated_at' AS TIMESTAMPTZ) AS updated_at, source_lsn, event_ms
  FROM j
)"""

DECODE_CUSTOMER_MESSAGES_SQL = _DECODE_SQL + "\nSELECT * FROM r\n"


SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "status", "created_at", "updated_at",
    "source_lsn", "is_deleted", "deleted_at",
]


def customer_silver_candidates(rows: DataFrame) -> DataFrame:
    """Silver-shaped rows from decoded customer changes."""
    is_delete = F.col("operation") == "DELETE"
    return rows.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_name", "email", "status", "created_at", "updated_at", "source_lsn",
        is_delete.alias("is_deleted"),
        F.when(is_delete, F.timestamp_millis("event_ms")).alias("deleted_at"),
        "kafka_partition", "kafka_offset",
    )


def merge_customer_changes(silver: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Silver customers: per id the change with the highest source position wins."""
    cand = customer_silver_candidates(rows)
    if silver is not None:
        cand = silver.select(*SILVER_CUSTOMER_COLUMNS).withColumns(
            {"kafka_partition": F.lit(None).cast("int"), "kafka_offset": F.lit(None).cast("long")}
        ).unionByName(cand)
    best = cdc.latest_by_position(cand, "customer_id", "source_lsn", tie=["kafka_partition", "kafka_offset"])
    return best.select(*SILVER_CUSTOMER_COLUMNS)


def apply_customer_messages_to_silver(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the messages into the kept silver customers under ``out``; deletes are soft deletes."""
    change = KeptTables(spark, out or scratch_path(spark, "silver-customers")).change()
    change.replace("customers", merge_customer_changes(change.read("customers"), decode_customer_messages(spark, folder)))
    return change.commit().read("customers")


APPLY_CUSTOMER_MESSAGES_TO_SILVER_SQL = _DECODE_SQL + """
SELECT customer_id, customer_name, email, status, created_at, updated_at, source_lsn,
       operation = 'DELETE' AS is_deleted,
       CASE WHEN operation = 'DELETE' THEN make_timestamptz(event_ms * 1000) END AS deleted_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_lsn DESC, kafka_partition DESC,
                                   kafka_offset DESC) AS rn FROM r WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""


# -------------------------------------------------- snapshot change capture

SHOPPER_COMPARED = ["full_name", "email", "country", "city", "segment"]


def shoppers_after_updates(shoppers: DataFrame, updates: DataFrame) -> DataFrame:
    """The customer extract overlaid per id with its latest change row.

    The latest row is the highest ``extracted_at`` then ``update_id``; a
    latest row marked deleted removes the customer.
    """
    latest = latest_per_key(
        updates.select("customer_id", "update_id", "extracted_at", "is_deleted", *SHOPPER_COMPARED),
        ["customer_id"],
        ["extracted_at", "update_id"],
    )
    kept_old = shoppers.select("customer_id", *SHOPPER_COMPARED).join(latest.select("customer_id"), "customer_id", "left_anti")
    live_new = latest.filter(~F.col("is_deleted")).select("customer_id", *SHOPPER_COMPARED)
    return kept_old.unionByName(live_new)


def capture_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """INSERT, UPDATE and DELETE events between the customer extract and the
    state after all change batches, with JSON before and after images."""
    shoppers = read_table(spark, folder, "shoppers")
    new = shoppers_after_updates(shoppers, read_table(spark, folder, "shopper_updates"))
    return cdc.capture_changes(shoppers, new, "customer_id", SHOPPER_COMPARED)


CAPTURE_SNAPSHOT_CHANGES_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, update_id DESC) rn
                 FROM shopper_updates) WHERE rn = 1
),
n AS (
  SELECT customer_id, full_name, email, country, city, segment FROM shoppers
  WHERE customer_id NOT IN (SELECT customer_id FROM l)
  UNION ALL
  SELECT customer_id, full_name, email, country, city, segment FROM l WHERE NOT is_deleted
),
j AS (
  SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
         CASE WHEN o.customer_id IS NULL THEN 'INSERT' WHEN n.customer_id IS NULL THEN 'DELETE'
              WHEN o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email
                OR o.country IS DISTINCT FROM n.country OR o.city IS DISTINCT FROM n.city
                OR o.segment IS DISTINCT FROM n.segment THEN 'UPDATE' END AS operation,
         CASE WHEN o.customer_id IS NOT NULL THEN to_json(struct_pack(full_name := o.full_name, email := o.email,
              country := o.country, city := o.city, segment := o.segment))::VARCHAR END AS before_image,
         CASE WHEN n.customer_id IS NOT NULL THEN to_json(struct_pack(full_name := n.full_name, email := n.email,
              country := n.country, city := n.city, segment := n.segment))::VARCHAR END AS after_image
  FROM shoppers o FULL OUTER JOIN n ON o.customer_id = n.customer_id
)
SELECT * FROM j WHERE operation IS NOT NULL
"""


def unreadable_customer_messages_from(messages: DataFrame) -> DataFrame:
    """Messages of a frame that could not be decoded, with partition and offset."""
    return cdc.unreadable_messages(messages).select(
        "topic", "kafka_partition", "kafka_offset", "msg_value", "received_at"
    )


UNREADABLE_CUSTOMER_MESSAGES_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_value, received_at FROM cdc_messages
WHERE msg_value IS NOT NULL AND NOT json_valid(msg_value)
"""


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Order status changes per month from the change log, with time spent in the old status.

    Each order's distinct changes are taken in log order (skew-safe keyed
    scan per order); a transition is a change whose status differs from the
    previous change's status. Counted in the UTC month of the new row's
    ``updated_at``, with the mean hours between the two updates.
    """
    from ..operators.windows import keyed_scan

    events = order_change_events(order_change_lines(spark, folder)).filter(~F.col("is_deleted")).select(
        "order_id", "lsn_key", "order_status", "updated_at"
    )
    scanned = keyed_scan(events, "order_id", ["lsn_key"],
                         lags={"prev_status": "order_status", "prev_updated_at": "updated_at"})
    moves = scanned.filter(F.col("prev_status").isNotNull() & ~F.col("order_status").eqNullSafe(F.col("prev_status")))
    hours = (F.col("updated_at").cast("double") - F.col("prev_updated_at").cast("double")) / 3600.0
    return moves.groupBy(
        F.trunc(F.to_date("updated_at"), "month").alias("month"),
        F.col("prev_status").alias("from_status"),
        F.col("order_status").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.round(F.avg(hours), 6).alias("avg_hours_in_from_status"))
