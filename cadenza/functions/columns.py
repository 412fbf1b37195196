"""Column expressions over paths, ids and feature arrays.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and can be used in ``select``/``filter``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, StringType

# Number of values in a stored feature vector that the clustering accepts.
FEATURE_DIM = 25822
# Audio file suffix the corpus listing accepts, compared case-sensitively.
AUDIO_EXTENSION = ".mp3"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feature_size(features: Column | str = "features") -> Column:
    """Number of elements, counting null elements; null for a null array."""
    return F.when(_col(features).isNotNull(), F.size(_col(features)))


def all_finite(features: Column | str = "features") -> Column:
    """True when every element is non-null and finite (no NaN, no infinity).

    Spark orders NaN above every number, so ``abs(x) < inf`` is false for
    NaN and for both infinities.
    """
    return F.coalesce(
        F.forall(_col(features), lambda x: x.isNotNull() & (F.abs(x) < F.lit(_INF))),
        F.lit(False))


def has_dimension(features: Column | str = "features", dim: int = FEATURE_DIM) -> Column:
    """True when the array has exactly ``dim`` elements (false for null)."""
    return F.coalesce(F.size(_col(features)) == F.lit(dim), F.lit(False))


def is_valid_vector(features: Column | str = "features", dim: int = FEATURE_DIM) -> Column:
    """Exactly ``dim`` elements, all non-null and finite: usable for clustering."""
    return has_dimension(features, dim) & all_finite(features)


def document_id(id_struct: Column | str = "_id") -> Column:
    """The object id of a feature document as a plain string."""
    return _col(id_struct).getField("oid")


def has_extension(path: Column | str = "path", ext: str = AUDIO_EXTENSION) -> Column:
    """Case-sensitive suffix test; null paths give null."""
    return _col(path).endswith(F.lit(ext))


def relative_segments(path: Column | str, root: str) -> Column:
    """Segments of ``path`` below ``root``, or null when it is not below it."""
    prefix = root.rstrip("/") + "/"
    p = _col(path)
    return F.when(p.startswith(prefix),
                  F.split(F.substring(p, len(prefix) + 1, 1 << 30), "/"))


def track_path(root: Column | str, folder: Column | str, name: Column | str) -> Column:
    """The path that identifies a track: ``root/folder/name``."""
    return F.concat_ws("/", _col(root), _col(folder), _col(name))


def last_segment(path: Column | str) -> Column:
    """The file name at the end of a path."""
    return F.substring_index(_col(path), "/", -1)


def cast_numeric(c: Column | str, to: DataType) -> Column:
    """String to number, with null where the text is not a number of that type.

    Follows Spark's rules: blanks are trimmed, integers must be in range,
    and doubles accept a trailing d/D/f/F as well as NaN and Infinity.
    """
    return _col(c).try_cast(to)


def coerce_feature(c: Column | str, data_type: DataType) -> Column:
    """Coerce a loosely typed feature field to an array of doubles, else null.

    The plan is chosen from the column's type: a list becomes a vector of the
    same values (null if any element is null), a number or numeric string a
    one-value vector, anything else null.
    """
    col = _col(c)
    if isinstance(data_type, ArrayType):
        arr = col.cast(ArrayType(DoubleType()))
        return F.when(F.exists(arr, lambda x: x.isNull()), F.lit(None)).otherwise(arr)
    if isinstance(data_type, StringType) or data_type.typeName() in (
            "double", "float", "integer", "long", "short", "byte", "decimal"):
        num = col.try_cast(DoubleType()) if isinstance(data_type, StringType) else col.cast(DoubleType())
        return F.when(num.isNotNull(), F.array(num))
    return F.lit(None).cast(ArrayType(DoubleType()))


def oid_as_int(c: Column | str = "oid") -> Column:
    """A document id read as a 32-bit integer, null unless it is one."""
    return cast_numeric(c, IntegerType())


# Scale that puts an event id (a non-negative 64-bit integer, below 10^19) under a timestamp.
_ID_SCALE = 10 ** 19


def event_order_key(ts: Column | str, event_id: Column | str) -> Column:
    """A single decimal that orders events by (timestamp, id).

    ``unix_micros(ts) * 10^19 + id`` as ``decimal(38,0)``: a later timestamp
    always wins and equal timestamps are ordered by the (non-negative) id.
    Unlike a struct, a decimal is a fixed-size aggregation buffer, so
    ``max_by(value, key)`` runs as a hash aggregate with map-side combining
    instead of sorting every partition.
    """
    from decimal import Decimal

    micros = F.unix_micros(_col(ts)).cast("decimal(19,0)")
    return (micros * F.lit(Decimal(_ID_SCALE)).cast("decimal(20,0)")
            + _col(event_id).cast("decimal(19,0)")).cast("decimal(38,0)")
