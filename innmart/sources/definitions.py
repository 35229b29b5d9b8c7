"""Store the DDL for warehouse tables and views alongside the data, so non-persistent catalogs can be restored."""

from innmart.sources.folders import ManagedFileSystem


class DefinitionStore:
    """Stores named DDL statements, with one set per table and one shared set for all views."""

    def __init__(self, folders: ManagedFileSystem, base_path: str):
        self._folders = folders
        self._tables = f"{base_path}/tables"
        self._views = f"{base_path}/views"

    def save_table(self, name: str, statements: dict[str, str]) -> None:
        """Upsert the DDL statements for a table or its partitions."""
        self._folders.update_note(f"{self._tables}/{name}", statements)

    def save_views(self, statements: dict[str, str]) -> None:
        """Upsert the DDL statements for the given views."""
        self._folders.update_note(self._views, statements)

    def statements(self) -> list[str]:
        """Return the DDL to restore an empty database: tables first, then views in the order first published."""
        paths = [
            *(f"{self._tables}/{name}" for name in self._folders.names(self._tables)),
            self._views,
        ]
        return [
            statement
            for path in paths
            for statement in self._folders.read_note(path).values()
        ]
