import datetime as dt

from threatscope.sources.schema import LOG_SCHEMA

UTC = dt.timezone.utc


def ts(text):
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC) if text else None


def log_row(**kw):
    row = {f.name: None for f in LOG_SCHEMA.fields}
    row.update(kw)
    if isinstance(row["timestamp"], str):
        row["timestamp"] = ts(row["timestamp"])
    return tuple(row[f.name] for f in LOG_SCHEMA.fields)


def logs_df(spark, rows):
    return spark.createDataFrame([log_row(**r) for r in rows], LOG_SCHEMA)


def naive_utc(value):
    if value is None:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return value
