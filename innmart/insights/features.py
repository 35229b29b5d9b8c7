"""Feature engineering for the booking models, using only attributes known at booking time.

The predictors are categorical, so bookings are pre-aggregated into one weighted row per combination of values.
The training set size therefore depends on the predictors' cardinality rather than the number of bookings.
"""

import datetime
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, lit, log2

from innmart.functions.measures import add_counts, or_zero
from innmart.operators.bookings import with_arrival_date

# Models are trained on arrivals before this date and evaluated on arrivals on or after it.
DEFAULT_CUTOFF = datetime.date(2024, 1, 1)

# Feature hashing fixes the model size and needs no vocabulary. A few hundred values rarely collide at this size.
NUM_HASH_FEATURES = 1 << 16


def with_predictors(staged: DataFrame) -> DataFrame:
    """Add the arrival date and bucketed count predictors to staged bookings."""
    return with_arrival_date(staged).withColumns(
        {
            "lead_band": floor(log2(col("lead_time") + 1)),
            "party": least(add_counts("adults", "children"), lit(5)),
            "requests": least(or_zero("total_of_special_requests"), lit(4)),
            "canceled_before": col("previous_cancellations") > 0,
            "needs_parking": col("required_car_parking_spaces") > 0,
        }
    )


def with_features(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str] = ()
) -> DataFrame:
    """Add the hashed `features` vector. Nulls and values unseen in training do not contribute to a prediction."""
    hasher = FeatureHasher(
        inputCols=[*categorical, *numeric],
        categoricalCols=categorical,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return hasher.transform(df)
