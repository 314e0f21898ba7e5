"""Exceptions for rejected requests. Each has a short ``outcome`` code for reports."""


class RequestRejectedError(Exception):
    """The request was rejected without changing any state."""

    outcome = "refused"


class InvalidNameError(RequestRejectedError):
    """A sensor type or topic name is not a plain identifier."""

    outcome = "bad_name"


class AlreadyExists(RequestRejectedError):
    """A sensor type or topic with this name already exists."""

    outcome = "exists"


class UnknownSensorTypeError(RequestRejectedError):
    """No sensor type with this name is registered."""

    outcome = "unknown_type"


class SchemaNotFoundError(RequestRejectedError):
    """The registry has no value schema for the topic."""

    outcome = "no_schema"


class UnfitSchema(RequestRejectedError):
    """A schema is not valid for a sensor type, or rows do not conform to their writer schema."""

    outcome = "bad_schema"


class UnexpectedJobCountError(RequestRejectedError):
    """A table is not written by exactly one job, so dropping it could break another job."""

    outcome = "unexpected_jobs"


class TablePathMismatchError(RequestRejectedError):
    """The registered path does not match the sensor type's table path."""

    outcome = "foreign_folder"


class LateRecordError(RequestRejectedError):
    """A record arrived after its state was evicted."""

    outcome = "too_late"
