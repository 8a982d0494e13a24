"""Load staged CSV files into the two session tables, in one pass over the stage."""

from tickloom.plans.stage_load import StagedTables, load_folder, open_history
from tickloom.sources.csv_records import SESSION_FILES
from tickloom.tables import SESSION_TIMESTAMP, USER_SESSION_CHANNEL
from tickloom.warehouse import TableSpec, Warehouse


def open_tables(
    warehouse: Warehouse,
    channel_spec: TableSpec = USER_SESSION_CHANNEL,
    timestamp_spec: TableSpec = SESSION_TIMESTAMP,
) -> StagedTables:
    """Open both target tables and their load history table, creating any that do not exist."""
    specs = {
        USER_SESSION_CHANNEL.short_name: channel_spec,
        SESSION_TIMESTAMP.short_name: timestamp_spec,
    }
    history = open_history(
        warehouse, f"{channel_spec.name}_and_{timestamp_spec.short_name}_files"
    )
    return StagedTables(
        SESSION_FILES,
        {name: warehouse.table(spec) for name, spec in specs.items()},
        history,
    )


def run(
    warehouse: Warehouse,
    stage_folder: str,
    channel_table: str = USER_SESSION_CHANNEL.name,
    timestamp_table: str = SESSION_TIMESTAMP.name,
    force: bool = False,
    verify: bool = False,
) -> StagedTables:
    """Load the session files under ``stage_folder``. See :func:`stage_load.load_folder` for details."""
    tables = open_tables(
        warehouse,
        USER_SESSION_CHANNEL.named(channel_table),
        SESSION_TIMESTAMP.named(timestamp_table),
    )
    load_folder(tables, stage_folder, force, verify)
    return tables
