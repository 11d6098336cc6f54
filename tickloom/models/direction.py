"""Predict the probability that a coin's next minute closes higher."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, signum, tanh, zeroifnull

from tickloom.functions.times import MINUTE, as_utc
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.canonical import minute_returns
from tickloom.operators.lookup import broadcast_if_small, lookup_join
from tickloom.session import materialize

# Scale for squashing returns with tanh, so that one bad tick is not mistaken for a market move.
_LARGE_RETURN = 0.003
# A coin's market sensitivity is shrunk towards zero, and gets half weight at this many samples.
_SHRINKAGE_PRIOR_COUNT = 500

_FEATURES = ["move", "unchanged", "market_move", "breadth", "expected_follow"]


def predict_bar_direction(prices: DataFrame, train_until: datetime) -> DataFrame:
    """Train on labels known before `train_until` and score every price from that time on.

    The logistic regression uses the latest coin and market returns and the coin's market
    sensitivity during training. The probability is 0.5 unless the training set has both classes.
    """
    samples = materialize(_build_samples(prices))
    cutoff = lit(as_utc(train_until))
    train_df = samples.filter(col("event_timestamp") + MINUTE < cutoff)
    test_df = samples.filter(col("event_timestamp") >= cutoff)
    if train_df.select("went_up").distinct().count() < 2:
        return test_df.select(*BAR_KEY, "went_up", lit(0.5).alias("up_probability"))

    market_agreement = F.sum((2 * col("label") - 1) * col("market_move"))
    sensitivities = broadcast_if_small(
        train_df.groupBy("symbol").agg(
            (market_agreement / (count("*") + _SHRINKAGE_PRIOR_COUNT)).alias(
                "following"
            )
        )
    )

    def with_market_sensitivity(df: DataFrame) -> DataFrame:
        expected_move = zeroifnull("following") * col("market_move")
        return lookup_join(df, sensitivities, ["symbol"], "left").withColumn(
            "expected_follow", expected_move
        )

    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = LogisticRegression(regParam=0.001, tol=1e-5)
    model = Pipeline(stages=[assembler, regression]).fit(
        with_market_sensitivity(train_df)
    )
    return model.transform(with_market_sensitivity(test_df)).select(
        *BAR_KEY,
        "went_up",
        vector_to_array(col("probability"))[1].alias("up_probability"),
    )


def _build_samples(prices: DataFrame) -> DataFrame:
    """Build features from the previous minute and a label from the next, where both exist."""
    log_return = col("log_return")
    returns = materialize(
        minute_returns(prices).select(
            *BAR_KEY,
            tanh(log_return / _LARGE_RETURN).alias("move"),
            (col("price_usd") > col("earlier_price")).alias("rose"),
        )
    )
    market_features = returns.groupBy("event_timestamp").agg(
        avg("move").alias("market_move"), avg(signum("move")).alias("breadth")
    )
    labels = returns.select(
        "symbol",
        (col("event_timestamp") - MINUTE).alias("event_timestamp"),
        col("rose").alias("went_up"),
    )
    samples = lookup_join(
        returns.drop("rose").join(labels, BAR_KEY), market_features, ["event_timestamp"]
    )
    return samples.withColumns(
        {
            "unchanged": (col("move") == 0).cast("double"),
            "label": col("went_up").cast("double"),
        }
    )
