"""Write strategies for stored tables: validated appends, deduplicating appends and upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct, to_json

from playmart.operators import rules
from playmart.operators.joins import null_safe_filter_join, narrow_to_keys
from playmart.operators.numbering import number_stored_rows
from playmart.schema import REJECTED_ROWS, Table
from playmart.storage.layout import event_day, get_affected_periods
from playmart.storage.scratch import Scratch
from playmart.storage.warehouse import StoredTable, Warehouse, new_load_name


class LoadRefused(Exception):
    """Raised when a strict load finds an invalid row. Nothing is written."""


def next_id(table: StoredTable) -> int:
    """Return the next generated id. Ids only increase, so the latest non-empty load is enough."""
    for load in reversed(table.loads()):
        (max_id,) = (
            table.read(load=load).agg(F.max(table.declared.generated_id)).first()
        )
        if max_id is not None:
            return max_id + 1
    return 0


def append_with_ids(
    table: StoredTable,
    batch_df: DataFrame,
    load: str | None = None,
    meanwhile: Callable[[], None] | None = None,
    *,
    gathered: bool = False,
) -> None:
    """Append a batch, which must be materialized by :class:`Scratch` if the table generates ids."""
    if table.declared.generated_id:
        batch_df = number_stored_rows(
            batch_df, table.declared.generated_id, next_id(table)
        )
    table.append(
        rules.cast_to_schema(batch_df, table.declared),
        load,
        gathered=gathered,
        meanwhile=meanwhile,
    )


def append_all_with_ids(table: StoredTable, loads: Mapping[str, DataFrame]) -> None:
    """Assign ids to each load in order, like :func:`append_with_ids`, and write them in parallel."""
    loads_with_ids, first_id = {}, next_id(table)
    for load, batch_df in loads.items():
        if not table.has_load(load):
            numbered_df = number_stored_rows(
                batch_df, table.declared.generated_id, first_id
            )
            loads_with_ids[load] = rules.cast_to_schema(numbered_df, table.declared)
            first_id += batch_df.count()
    table.append_all(loads_with_ids)


def keep_rejected(
    warehouse: Warehouse,
    table: Table,
    bad: DataFrame,
    load: str,
    *,
    only_new: bool = False,
) -> None:
    """Write rows that failed validation for ``table`` to ``rejected_rows``, with their violations.

    With ``only_new``, skip rows that an earlier load already recorded for this table.
    """
    rejects_table = warehouse.table(REJECTED_ROWS)
    record = struct(*[name for name in table.data_columns if name in bad.columns])
    rejected_df = bad.select(
        lit(load).alias("load"),
        lit(table.name).alias("table_name"),
        rules.violations(bad, table).alias("violations"),
        to_json(record, {"ignoreNullFields": "false"}).alias("record"),
    )
    if only_new and rejects_table.loads():
        existing_df = rejects_table.read().where(col("table_name") == table.name)
        rejected_df = rejected_df.join(existing_df, "record", "anti")
    rejects_table.append(rejected_df, f"{load}.{table.name}")


def prepare_reject_writer(
    warehouse: Warehouse,
    table: Table,
    bad: DataFrame | None,
    load: str,
    *,
    strict: bool = False,
    only_new: bool = False,
) -> Callable[[], None] | None:
    """Return a callback, if needed, that records the ``bad`` rows while valid rows are written.

    With ``strict``, an invalid row raises :class:`LoadRefused` immediately instead.
    """
    if bad is None:
        return None
    if not strict:
        return partial(keep_rejected, warehouse, table, bad, load, only_new=only_new)
    if violation := bad.select(inline(rules.violations(bad, table))).first():
        raise LoadRefused(
            f"{table.name}.{violation.column_name}: a row breaks the rule {violation.rule}"
        )
    return None


def read_related_rows(
    table: StoredTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    date_columns: Sequence[Column] = (),
) -> DataFrame:
    """Read the rows a batch may affect, pruned to its periods and prefiltered by its ``keys``.

    Periods are derived from the batch's event times unless ``date_columns`` is given.
    """
    table_def, periods = table.declared, None
    if table_def.event_time:
        periods = get_affected_periods(
            table_def, batch_df, *(date_columns or [event_day(table_def)])
        )
    key_filter = partial(narrow_to_keys, batch=batch_df, keys=keys)
    return table.read(periods=periods, narrow=key_filter, hidden=True)


def filter_new_rows(
    table: StoredTable, batch_df: DataFrame, dedup_columns: Sequence[str]
) -> DataFrame:
    """Return the rows not already in the table, using a null-safe match on ``dedup_columns``."""
    return null_safe_filter_join(
        batch_df,
        read_related_rows(table, batch_df, dedup_columns),
        dedup_columns,
        "anti",
    )


def filter_new_keys(table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Return the rows whose non-null distribution key is new, without shuffling the table."""
    table_def = table.declared
    existing_df = table.read(
        periods=get_affected_periods(table_def, batch_df, event_day(table_def))
    )
    return batch_df.join(existing_df, table_def.distribute_by, "anti")


def append_new_keys(table: StoredTable, df: DataFrame, load: str) -> None:
    """Append the rows that pass :func:`filter_new_keys`. ``df`` must already be deduplicated."""
    if table.has_load(load):
        return
    with Scratch(table.spark) as scratch:
        table.append(
            filter_new_keys(table, scratch.keep(df)) if table.loads() else df, load
        )


def validate_and_append(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    *,
    load: str | None = None,
    strict: bool = False,
    only_new: bool = False,
    gathered: bool = False,
) -> StoredTable:
    """Append the rows that pass the table's validation rules; write the rest to ``rejected_rows``.

    Args:
        load: Name of the load. If it has already committed, this is a no-op.
        strict: Raise :class:`LoadRefused` on any invalid row and leave the table unchanged.
        only_new: Skip rows that already exist in the table or were previously rejected.
        gathered: See :meth:`StoredTable.append`.
    """
    load = load or new_load_name()
    target_table = warehouse.table(table)
    if target_table.has_load(load):
        return target_table
    is_invalid = rules.violates_any_rule(df, table)
    skip_existing = only_new and bool(target_table.loads())
    with Scratch(warehouse.spark) as scratch:
        # Only id assignment and deduplication need materialized rows. Other loads write just once.
        if table.generated_id or skip_existing:
            valid_df, invalid_df = scratch.split(df, is_invalid)
            gathered = False
        else:
            valid_df, invalid_df = df.where(~is_invalid), df.where(is_invalid)
        write_rejects = prepare_reject_writer(
            warehouse, table, invalid_df, load, strict=strict, only_new=only_new
        )
        text_columns = {
            field.name: col(field.text_of) for field in table.fields if field.text_of
        }
        valid_df = valid_df.withColumns(text_columns)
        if skip_existing:
            dedup_columns = [*table.data_columns, *text_columns]
            valid_df = scratch.keep(
                filter_new_rows(
                    target_table, rules.cast_to_schema(valid_df, table), dedup_columns
                )
            )
        append_with_ids(
            target_table, valid_df, load, meanwhile=write_rejects, gathered=gathered
        )
    return target_table


def merge_into(
    table: StoredTable,
    df: DataFrame,
    reduce_by_key: Callable[[DataFrame], DataFrame],
    load: str | None = None,
) -> None:
    """Upsert rows into a keyed table. Only the keys present in ``df`` are written.

    ``reduce_by_key`` reduces rows with the table's schema to one per key. It is applied to the
    incoming rows and then to their union with the existing rows, so it must be commutative and
    associative.
    """
    load = load or new_load_name()
    if table.has_load(load):
        return
    if not table.loads():
        table.append(reduce_by_key(df), load)
        return
    key_columns = table.declared.key
    with Scratch(table.spark) as scratch:
        updates_df = scratch.keep(reduce_by_key(df))
        existing_df = null_safe_filter_join(
            read_related_rows(table, updates_df, key_columns),
            updates_df,
            key_columns,
            "semi",
        )
        table.append(reduce_by_key(existing_df.unionByName(updates_df)), load)
