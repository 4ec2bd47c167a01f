"""Decoding and parsing topic payloads with built-in Spark expressions.

A driver-event payload is one CSV line of ten fields.  Validation and
parsing run entirely in the JVM: a linear-time regular expression checks
the line shape, ``from_csv`` splits it, and each field is checked against
its type rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.timefmt import parse_utc, utc_wallclock

PAYLOAD_FIELDS = ["eventId", "driverId", "driverName", "eventTime", "eventType",
                  "latitudeColumn", "longitudeColumn", "routeId", "routeName", "truckId"]

# One CSV field: a quoted field (doubled quotes inside), or unquoted text that
# does not start with a quote and holds no comma or line break.  Possessive
# quantifiers keep the match linear in the line length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n][^,\r\n]*+|)'
TEN_FIELDS = rf"^{_FIELD}(?:,{_FIELD}){{9}}\z"

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "nullValue": "", "mode": "PERMISSIVE"}
_RAW_SCHEMA = ", ".join(f"`{f}` string" for f in PAYLOAD_FIELDS)

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def decode_value(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each maximal invalid byte sequence becomes
    U+FFFD, so decoding never fails.  NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def _checked(f: Column, raw_bytes: Column, text: Column) -> Column:
    """The failing rule (or NULL) and the ten typed fields, from the split fields ``f``."""
    def integer(name):
        return F.when(f[name].rlike(_INTEGER), f[name].try_cast("bigint"))

    def decimal(name):
        return F.when(f[name].rlike(_DECIMAL), f[name].try_cast("double"))

    typed = {
        "eventId": integer("eventId"),
        "driverId": integer("driverId"),
        "driverName": f["driverName"],
        "eventTime": F.when(f["eventTime"].rlike(_EVENT_TIME), parse_utc(f["eventTime"], EVENT_TIME_FORMAT)),
        "eventType": f["eventType"],
        "latitudeColumn": decimal("latitudeColumn"),
        "longitudeColumn": decimal("longitudeColumn"),
        "routeId": integer("routeId"),
        "routeName": f["routeName"],
        "truckId": integer("truckId"),
    }
    fields_ok = typed["eventId"].isNotNull()
    for name in ("driverId", "eventTime", "latitudeColumn", "longitudeColumn", "routeId", "truckId"):
        fields_ok = fields_ok & (f[name].isNull() | typed[name].isNotNull())
    reason = (F.when(raw_bytes.isNull(), "null_value")
              .when(~F.is_valid_utf8(text), "not_utf8")
              .when(F.length(raw_bytes) == 0, "empty")
              .when(~text.rlike(TEN_FIELDS), "field_count")
              .when(~fields_ok, "bad_field"))
    return F.struct(reason.alias("reason"), *[c.alias(n) for n, c in typed.items()])


def parse_event_payload(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (NULL when the payload is a valid event) and the ten typed
    event fields (NULL for invalid records).

    Reasons, first that applies: ``null_value``, ``not_utf8``, ``empty``,
    ``field_count`` (not exactly ten CSV fields), ``bad_field`` (a field
    breaks its type rule).

    A line is split only once it has ten fields, since the CSV parser stops at
    lines with tens of thousands.  The check is one generated row per record,
    which the optimizer does not copy into filters, so each line is parsed once.
    """
    raw_bytes = F.col(value)
    text = raw_bytes.cast("string")
    split = F.array(F.from_csv(F.when(text.rlike(TEN_FIELDS), text), _RAW_SCHEMA, _CSV_OPTIONS))
    checked = F.transform(split, lambda f: _checked(f, raw_bytes, text))
    typed = F.transform(checked, lambda p: F.struct(
        p["reason"].alias("reason"), *[F.when(p["reason"].isNull(), p[n]).alias(n) for n in PAYLOAD_FIELDS]))
    return records.select(*records.columns, F.inline_outer(typed))


def _plain_decimal(column: Column) -> Column:
    """A finite double in plain decimal notation, which reads back as the same double."""
    text = column.cast("string")
    part = lambda n: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", n)
    digits, shift = F.concat(part(2), part(3)), part(4).cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), shift + 1), shift + 1, "0"), F.lit("."), F.substring(digits, shift + 2, F.length(digits)))
    return F.when(F.instr(text, "E") > 0, F.concat(part(1), F.when(shift < 0, small).otherwise(large))).otherwise(text)


def event_payload(events: DataFrame) -> Column:
    """Each event as the CSV line that ``parse_event_payload`` reads: an empty field for NULL,
    texts in quotes, the time in UTC cut to milliseconds.  NULL where a line cannot carry
    the event, because a text holds a line break or a coordinate is not a finite number."""
    texts, coordinates = ("driverName", "eventType", "routeName"), ("latitudeColumn", "longitudeColumn")
    fields = {name: F.col(name).cast("string") for name in PAYLOAD_FIELDS}
    fields |= {name: F.when(F.col(name) != "", F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))) for name in texts}
    fields |= {name: _plain_decimal(F.col(name)) for name in coordinates}
    fields["eventTime"] = F.date_format(utc_wallclock(events.sparkSession, F.col("eventTime")), EVENT_TIME_FORMAT)
    broken = [F.coalesce(F.col(name).rlike("[\r\n]"), F.lit(False)) for name in texts]
    endless = [F.coalesce(F.isnan(name) | (F.abs(name) == float("inf")), F.lit(False)) for name in coordinates]
    line = F.concat_ws(",", *[F.coalesce(fields[name], F.lit("")) for name in PAYLOAD_FIELDS])
    return F.when(~F.greatest(*broken, *endless), line)
