"""Label trips with zone, borough and payment names from the lookups.

The trip side is not shuffled as long as Spark sees that a lookup is below its
broadcast threshold; a larger lookup is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_trips(
    trips: DataFrame,
    zones: DataFrame,
    payments: DataFrame,
    pickup_id: str = "pu_location_id",
    dropoff_id: str = "do_location_id",
    payment_code: str = "payment_type",
) -> DataFrame:
    """Left-join pickup and dropoff zone/borough and the payment name.

    Unmatched ids and NULL codes keep their row with NULL labels; lookup
    strings (including the literal ``NA`` and ``N/A``) are copied as stored.
    """
    z, p = zones, payments
    pu = z.select(F.col("locationid").alias("_pu_id"), F.col("zone").alias("pickup_zone"),
                  F.col("borough").alias("pickup_borough"))
    do = z.select(F.col("locationid").alias("_do_id"), F.col("zone").alias("dropoff_zone"),
                  F.col("borough").alias("dropoff_borough"))
    pay = p.select(F.col("payment_type_id").alias("_pay_id"), "payment_type_name")
    return (
        trips.join(pu, F.col(pickup_id) == F.col("_pu_id"), "left")
        .join(do, F.col(dropoff_id) == F.col("_do_id"), "left")
        .join(pay, F.col(payment_code) == F.col("_pay_id"), "left")
        .drop("_pu_id", "_do_id", "_pay_id")
    )
