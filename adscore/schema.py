"""Column catalogue, types and defaults of the advertising impression data.

Every job addresses impressions by these fixed names. Types are explicit so that a
batch never changes shape because of what happens to be in it.
"""

from __future__ import annotations

from pyspark.sql import types as T

IMPID = "impid"
APP_OR_SITE = "appOrSite"
BIDFLOOR = "bidfloor"
CITY = "city"
EXCHANGE = "exchange"
INTERESTS = "interests"
LABEL = "label"
MEDIA = "media"
NETWORK = "network"
OS = "os"
PUBLISHER = "publisher"
SIZE = "size"
TIMESTAMP = "timestamp"
TYPE = "type"
USER = "user"

# The 15 fields of a labelled impression, in the order of the impression log.
IMPRESSION_FIELDS: list[tuple[str, T.DataType]] = [
    (IMPID, T.StringType()),
    (APP_OR_SITE, T.StringType()),
    (BIDFLOOR, T.DoubleType()),
    (CITY, T.StringType()),
    (EXCHANGE, T.StringType()),
    (INTERESTS, T.StringType()),
    (LABEL, T.BooleanType()),
    (MEDIA, T.StringType()),
    (NETWORK, T.StringType()),
    (OS, T.StringType()),
    (PUBLISHER, T.StringType()),
    (SIZE, T.ArrayType(T.LongType())),
    (TIMESTAMP, T.LongType()),
    (TYPE, T.StringType()),
    (USER, T.StringType()),
]

IMPRESSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in IMPRESSION_FIELDS])
# A bid request is an impression without its label.
REQUEST_SCHEMA = T.StructType([f for f in IMPRESSION_SCHEMA.fields if f.name != LABEL])

IMPRESSION_COLUMNS = [n for n, _ in IMPRESSION_FIELDS]
REQUEST_COLUMNS = [n for n in IMPRESSION_COLUMNS if n != LABEL]

STRING_COLUMNS = [n for n, t in IMPRESSION_FIELDS if isinstance(t, T.StringType)]

# Text columns that the preparation fills with the four-letter string 'null'.
FILLED_TEXT_COLUMNS = [APP_OR_SITE, CITY, EXCHANGE, INTERESTS, MEDIA, NETWORK, OS,
                       PUBLISHER, TYPE, USER]
TEXT_FILL = "null"
BIDFLOOR_FILL = 0.0
LABEL_FILL = False

# Category columns indexed by frequency rank, in indexing order.
CATEGORY_COLUMNS = [APP_OR_SITE, CITY, EXCHANGE, MEDIA, NETWORK, OS, PUBLISHER, TYPE,
                    INTERESTS]
# The model's six features, in vector order; all but bidfloor are category indices.
FEATURE_COLUMNS = [APP_OR_SITE, BIDFLOOR, EXCHANGE, MEDIA, OS, TYPE]
CATEGORICAL_FEATURES = [c for c in FEATURE_COLUMNS if c != BIDFLOOR]
# The ad slot size as text, a further category that a model may use.
SIZE_NAME = "size_name"

# Operating-system spellings and the name each maps to. Matching is exact and
# case-sensitive; anything not listed becomes 'unknown'.
OS_NAMES: dict[str, list[str]] = {
    "android": ["android", "Android"],
    "iOS": ["iOS", "ios"],
    "windows phone": ["Windows Phone OS", "WindowsPhone", "Windows Mobile OS", "WindowsMobile"],
    "null": ["null"],
    "unknown": ["other", "Unknown"],
    "blackberry": ["blackberry", "Rim"],
    "webOS": ["WebOS"],
    "symbian": ["Symbian"],
    "bada": ["Bada"],
    "windows": ["windows"],
}
OS_FALLBACK = "unknown"

# Timestamps at or above this value are in milliseconds rather than seconds.
MILLISECOND_THRESHOLD = 100_000_000_000

# Reproducible split: seed text prefixed to the impression id before hashing.
SPLIT_SEED = 42
TRAIN_PERCENT = 70
