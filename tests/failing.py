"""Fault injection: simulate a crash after a load writes its files but before it commits."""

from playmart.schema import Table
from playmart.storage.warehouse import StoredTable, Warehouse


class MadeUpCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_commit(warehouse: Warehouse, table: Table) -> None:
    """Make the next load of ``table`` fail before it commits. Subsequent loads succeed."""

    def crash_once(stored_table: StoredTable, directory: str) -> None:
        if stored_table.declared == table:
            warehouse.audits.remove(crash_once)
            raise MadeUpCrash(directory)

    warehouse.audits.append(crash_once)
