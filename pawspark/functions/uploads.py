"""Photo-upload screening: extension, type test, size limit and stored name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pawspark.functions.text import ColumnOrName, _c
from pawspark.schema import MAX_UPLOAD_BYTES

# Image types the upload accepts; the test is an unanchored search, so
# '.jpgx' passes and '.png.exe' does not.
ALLOWED_TYPES = r"jpeg|jpg|png|webp"


def extension(c: ColumnOrName = "original_name") -> Column:
    """From the last '.' to the end; '' without a dot or for a leading dot only."""
    return F.regexp_extract(_c(c), r"(?s)^.+(\.[^.]*)$", 1)


def type_allowed(ext: ColumnOrName, mime: ColumnOrName) -> Column:
    """Both the lower-cased extension and the MIME type name an image type."""
    return F.coalesce(
        F.lower(_c(ext)).rlike(ALLOWED_TYPES) & _c(mime).rlike(ALLOWED_TYPES),
        F.lit(False))


def upload_verdict(ext: ColumnOrName, mime: ColumnOrName, size: ColumnOrName) -> Column:
    """'ignored' for a wrong type, 'too_large' above 5 MiB, else 'accepted'."""
    return (F.when(~type_allowed(ext, mime), F.lit("ignored"))
            .when(_c(size) > MAX_UPLOAD_BYTES, F.lit("too_large"))
            .otherwise(F.lit("accepted")))


def epoch_millis(ts: ColumnOrName) -> Column:
    """Milliseconds since the epoch of a zone-less UTC wall time."""
    return F.timestamp_diff("MILLISECOND",
                            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))


def stored_name(ts: ColumnOrName, key: ColumnOrName, ext: ColumnOrName) -> Column:
    """'<epoch ms>-<key><ext>': the upload time, the change's key, the extension.

    The row's unique key stands where a random number would, so a retried
    job names the same file the same way.
    """
    return F.concat(epoch_millis(ts).cast("string"), F.lit("-"),
                    _c(key).cast("string"), _c(ext))
