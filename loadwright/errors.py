"""Exceptions that abort a load. Individual invalid rows are quarantined instead."""


class LoadError(Exception):
    """Base class for all errors raised by this library."""


class DefinitionError(LoadError):
    """A table or schema definition is inconsistent or does not contain the requested item."""


class BindingError(LoadError):
    """The source columns cannot be mapped to the target columns."""


class KeyRangeError(LoadError):
    """A surrogate key would fall outside the range 1 to 2^63 - 1."""


class OrphanError(LoadError):
    """A change would leave orphaned child rows."""


class ConflictError(LoadError):
    """A concurrent writer or a retried task modified the target during a load."""
