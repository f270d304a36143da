"""Errors raised by governed reads before any table is scanned."""


class MissingKey(RuntimeError):
    """A job needs the table key, and none is configured."""


class AccessDenied(PermissionError):
    """A principal may not run an operation.

    ``reason`` is the machine-readable code (``ROLE_DENIED``, ``NOT_LINKED``),
    the same codes that write jobs put in their ``reject_reason`` column.
    """

    def __init__(self, reason: str, detail: str = ""):
        self.reason = reason
        super().__init__(f"{reason}: {detail}" if detail else reason)
