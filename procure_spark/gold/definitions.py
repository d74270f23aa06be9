"""Spark SQL definitions of the alias and business views persisted in the catalog.

The business views return the same rows as ``masters.build_master`` and
``reconciliation.reconcile``. No data statistics are hard-coded, so the queries stay correct and
evenly partitioned as the tables grow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from procure_spark.domains import Domain
from procure_spark.gold.masters import Master
from procure_spark.gold.reconciliation import ORDER_DETAILS, value_group

# Sized so that an average bucket holds one eighth of the hot-bucket row threshold.
_BUCKETS_PER_TASK = 16

# A join key is hot (``crowded_keys``) if it has more than half the average rows per task, so there
# are at most two per task, which bounds both broadcasts. Its orders and receipts are salted into
# slices, and each pair of slices (a tile) is joined independently. The order value is attributed
# to the first row of the tile containing the group's first order and the key's first receipt.
# All other keys use a single tile.
#
# Rows are first counted by key hash bucket, to avoid shuffling every key just to detect the few
# hot ones. A hot key's bucket is also hot, and there are likewise at most two of those per task.
_RECONCILIATION_SQL = """
WITH orders AS (
    SELECT *, trim(order_number) AS order_key, trim(item_code) AS item_key,
        struct(trim(order_number), trim(item_code), {group}) AS value_group,
        struct(~id, last_updated, batch_path) AS order_rank
    FROM (
        SELECT id, order_date, item_category_code, item_code, order_number, {details},
            order_value, last_updated, batch_path
        FROM {orders}
    )
), receipts AS (
    SELECT trim(purchase_order_number) AS order_key, trim(item_code) AS item_key,
        grn_date, grn_number, net_amount,
        struct(TIMESTAMP_NTZ '1970-01-01' - grn_date, ~id, last_updated, batch_path) AS receipt_rank
    FROM {receipts}
    WHERE purchase_order_number IS NOT NULL AND item_code IS NOT NULL
), task_share AS (
    SELECT ceil(count(*) / {tasks}) AS task_rows FROM ({stored_rows})
), crowded_buckets AS (
    SELECT {bucket} AS bucket
    FROM (SELECT order_key, item_key FROM receipts UNION ALL SELECT order_key, item_key FROM orders)
    GROUP BY bucket
    HAVING count(*) > greatest({min_hot_rows}, (SELECT * FROM task_share) / 2)
), crowded_keys AS (
    SELECT /*+ BROADCAST(crowded_buckets) */
        struct(order_key, item_key) AS key, max(receipt_rank) AS first_receipt,
        ceil(8 * count_if(receipt_rank IS NULL) / (SELECT * FROM task_share)) AS order_slices,
        ceil(8 * count(receipt_rank) / (SELECT * FROM task_share)) AS receipt_slices
    FROM (
        SELECT order_key, item_key, receipt_rank FROM receipts
        UNION ALL SELECT order_key, item_key, NULL FROM orders
    )
    LEFT SEMI JOIN crowded_buckets ON bucket = {bucket}
    GROUP BY order_key, item_key
    HAVING count(*) > greatest({min_hot_rows}, (SELECT * FROM task_share) / 2)
), crowded_groups AS (
    SELECT /*+ BROADCAST(crowded_buckets) */ value_group, max(order_rank) AS first_order
    FROM orders
    LEFT SEMI JOIN crowded_buckets ON bucket = {bucket}
    GROUP BY value_group
    HAVING count(*) > greatest({min_hot_rows}, (SELECT * FROM task_share) / 2)
), order_tiles AS (
    SELECT /*+ BROADCAST(crowded_keys, crowded_groups) */ orders.*, first_order, first_receipt,
        pmod(
            xxhash64(value_group, if(first_order IS NULL, NULL, order_rank)),
            greatest(order_slices, 1)
        ) AS order_slice,
        explode(sequence(0L, greatest(receipt_slices, 1) - 1)) AS receipt_slice
    FROM orders
    LEFT JOIN crowded_groups USING (value_group)
    LEFT JOIN crowded_keys ON key = struct(order_key, item_key)
), receipt_tiles AS (
    SELECT /*+ BROADCAST(crowded_keys) */ receipts.*,
        explode(sequence(0L, greatest(order_slices, 1) - 1)) AS order_slice,
        pmod(xxhash64(receipt_rank), greatest(receipt_slices, 1)) AS receipt_slice
    FROM receipts
    LEFT JOIN crowded_keys ON key = struct(order_key, item_key)
), pairs AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY order_key, item_key, order_slice, receipt_slice, value_group
            ORDER BY receipt_rank DESC, order_rank DESC
        ) = 1
        AND (first_order IS NULL OR order_rank = first_order)
        AND (first_receipt IS NULL OR receipt_rank = first_receipt) AS is_first
    FROM order_tiles
    LEFT JOIN receipt_tiles USING (order_key, item_key, order_slice, receipt_slice)
    WHERE receipt_rank IS NOT NULL OR first_receipt IS NULL
)
SELECT order_date AS pur_order_date, item_category_code, item_code AS pur_item_code,
    order_number AS pur_order_number, {details}, if(is_first, order_value, '0') AS pur_order_value,
    grn_date, grn_number, net_amount AS grn_net_amount
FROM pairs
"""


def latest_versions_sql(domain: Domain, table: str) -> str:
    """Build SQL for the latest record per id. Spark's per-task rank limit avoids skew."""
    return f"""
        SELECT * EXCEPT (_rank) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY `{domain.id_column}`
                ORDER BY `{domain.stamp_column}` DESC, batch_path DESC
            ) AS _rank
            FROM {table}
        )
        WHERE _rank = 1
    """


def master_list_sql(master: Master, sources: Mapping[Domain, str]) -> str:
    """Build SQL for a master list over the given source tables or views."""
    candidates_sql = " UNION ALL ".join(
        f"SELECT {', '.join(f'{domain.name_of(c)} AS {c}' for c in master.columns)} FROM {source}"
        for domain, source in sources.items()
        if all(map(domain.has, master.columns))
    )
    codes = ", ".join(master.codes)
    sort_keys = [
        *(f"coalesce(-length({name}), 1)" for name in master.names),
        *master.names,
    ]
    return f"""
        SELECT {", ".join(c if c in master.codes else f"winner.{c}" for c in master.columns)}
        FROM (
            SELECT {codes}, min(struct({", ".join(sort_keys)})) AS winner
            FROM ({candidates_sql})
            WHERE {" AND ".join(f"{code} IS NOT NULL" for code in master.codes)}
            GROUP BY {codes}
        )
        ORDER BY {codes}
    """


def reconciliation_sql(
    views: Sequence[str],
    tables: Sequence[str],
    attribute_by: str,
    num_tasks: int,
    min_hot_rows: int,
) -> str:
    """Build SQL that reconciles the order and receipt ``views`` across ``num_tasks`` tasks.

    The underlying ``tables`` are used only for row counts, which read just the file footers.
    """
    return _RECONCILIATION_SQL.format(
        orders=views[0],
        receipts=views[1],
        stored_rows=" UNION ALL ".join(f"SELECT 1 FROM {table}" for table in tables),
        group=", ".join(value_group(attribute_by)),
        details=", ".join(ORDER_DETAILS),
        tasks=num_tasks,
        bucket=f"pmod(xxhash64(order_key, item_key), {_BUCKETS_PER_TASK * num_tasks})",
        min_hot_rows=min_hot_rows,
    )
