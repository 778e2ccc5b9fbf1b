"""Exception types that callers may want to handle separately."""


class VaultError(Exception):
    """Base class for all vaultweave exceptions."""


class MetadataError(VaultError):
    """Raised when a model is inconsistent or references a table or column that does not exist."""


class TableError(VaultError):
    """Raised when a stored table is missing or cannot be written to."""


class OutdatedSnapshotError(VaultError):
    """Raised when a snapshot is older than one already loaded and would delete every key added since."""


class DuplicateKeyError(VaultError):
    """Raised when a batch contains multiple versions of a key but the satellite expects only one."""
