"""Exceptions raised before anything is written."""


class LoadRejected(ValueError):
    """A source extract may not be loaded (NULL or repeated business keys, back-dated load)."""


class BackDatedLoad(LoadRejected):
    """A load is dated before the newest open version of the dimension."""


class ConfigError(ValueError):
    """A control row or column list cannot drive a load."""


class StoreError(RuntimeError):
    """A stored table is missing, unreadable or of the wrong kind."""
