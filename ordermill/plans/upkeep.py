"""Table maintenance: small-file compaction, unreferenced folder detection and Parquet export."""

from collections import Counter
from collections.abc import Iterable

from ordermill.session import map_concurrently
from ordermill.sources.files import Folder
from ordermill.sources.store import (
    WRITE_PREFIX,
    StoreView,
    Table,
    TableStore,
    day_of_folder,
)


def compact(store: TableStore, table: Table) -> None:
    """Compact only the daily partitions that appends have spread across multiple folders."""
    with store.transaction() as transaction:
        folder_counts = Counter(map(day_of_folder, transaction.folders(table)))
        if days := [day for day, count in folder_counts.items() if count > 1]:
            transaction.replace_days(table, transaction.read(table, days), days)


def unused_folders(store: TableStore) -> list[str]:
    """List write folders that are no longer referenced. Delete them only when no job is running."""
    view = store.view()
    referenced_writes = {
        folder.split("/")[0]
        for table in view.tables()
        for folder in view.folders(table)
    }
    return [
        f"{store.root}/{table}/{write_folder}"
        for table in Folder(store.spark, store.root).names("[^_]*")
        for write_folder in Folder(store.spark, f"{store.root}/{table}").names(
            f"{WRITE_PREFIX}*"
        )
        if write_folder not in referenced_writes
    ]


def export_tables(view: StoreView, tables: Iterable[Table], output_dir: str) -> None:
    """Export tables to `<output_dir>/<table>` as plain Parquet, readable without this library."""

    def export_table(table: Table) -> None:
        view.read(table).write.parquet(f"{output_dir}/{table.name}")

    map_concurrently(view.spark, export_table, tables)
