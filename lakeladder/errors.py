"""User-facing exceptions that describe what to fix before rerunning a job."""


class PipelineError(Exception):
    """A job cannot continue until its rules, input or tables are corrected."""


class RuleError(PipelineError):
    """A rule is missing, incomplete or incompatible with the table it references."""


class SchemaChangeError(PipelineError):
    """Incoming data is incompatible with the target table's schema."""


class TableExistsError(PipelineError):
    """A write would replace an existing table that must not be overwritten."""


class CheckpointError(PipelineError):
    """A stream's checkpoint does not belong to its target table."""
