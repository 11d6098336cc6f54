"""Dashboard panels built from warehouse tables, in display order."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.functions.times import DAY, as_utc_or_now
from tickloom.operators import canonical, dashboard, staging
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.symbols import make_coin_filter, resolve_tickers
from tickloom.session import run_concurrently
from tickloom.sources.warehouse import Warehouse

# The coin, timestamp and primary metric columns of each panel.
_PANEL_SUMMARY_COLUMNS = {
    "live_prices": ("symbol", "event_timestamp", "price_usd"),
    "price_trend": ("symbol", "event_timestamp", "avg_price"),
    "volatility_ranking": ("symbol", "window_hour", "composite_volatility_score"),
    "market_cap_ranking": ("ticker", "snapshot_date", "market_cap"),
    "candle_table": ("ticker", "candle_time", "candle_change_pct"),
    "price_change_ranking": ("ticker", "snapshot_date", "price_change"),
}


class Dashboard:
    """Dashboard queries, one method per panel, over the tables as of construction time.

    All panels are filtered to `selected_coins` (default: all) and ranked within that selection.
    Pass a list of case-insensitive coin IDs or tickers, or a DataFrame with a `ticker` column.
    """

    PANELS = tuple(_PANEL_SUMMARY_COLUMNS)

    def __init__(
        self,
        warehouse: Warehouse,
        coins: DataFrame,
        selected_coins: Sequence[str] | DataFrame | None = None,
    ):
        raw = warehouse.raw_tables(coins)
        tables = (raw.bars, raw.markets, raw.candles, warehouse.volatility_mart.read())
        if selected_coins is not None:
            tickers = (
                selected_coins
                if isinstance(selected_coins, DataFrame)
                else resolve_tickers(selected_coins, coins)
            )
            tables = map(make_coin_filter(tickers, coins), tables)
        bars, markets, candles, self._volatility = tables
        self._coins = coins
        self._bars = staging.stage_bars(bars)
        self._snapshots = canonical.latest_snapshots(
            staging.stage_markets(markets), coins
        )
        self._candles = staging.stage_candles(candles)

    def live_prices(self) -> DataFrame:
        return dashboard.live_prices(self._bars).orderBy("symbol")

    def price_trend(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the price trend. `end` defaults to now and `start` to one day before `end`."""
        end = as_utc_or_now(end)
        return dashboard.price_trend(self._bars, start or end - DAY, end).orderBy(
            BAR_KEY
        )

    def volatility_ranking(self) -> DataFrame:
        return dashboard.volatility_ranking(self._volatility).orderBy("position")

    def market_cap_ranking(self) -> DataFrame:
        return dashboard.market_cap_ranking(self._snapshots).orderBy("position")

    def candle_table(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        latest_candles = dashboard.candle_table(
            self._candles, self._coins, start=start, end=end
        )
        return latest_candles.orderBy("ticker", "position")

    def price_change_ranking(self) -> DataFrame:
        return dashboard.price_change_ranking(self._snapshots).orderBy("position")


def refresh_dashboard(
    warehouse: Warehouse,
    coins: DataFrame,
    output_path: str,
    selected_coins: Sequence[str] | DataFrame | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write all six panels in full, each to a new directory under `output_path`.

    `start` and `end` apply only to the price trend. Returns the written rows as a single
    DataFrame of (panel, coin, shown_at, value, direction, position).
    """
    spark = warehouse.spark
    panel_queries = Dashboard(warehouse, coins, selected_coins)

    def write_panel(name: str) -> DataFrame:
        df = (
            panel_queries.price_trend(start, end)
            if name == "price_trend"
            else getattr(panel_queries, name)()
        )
        df.write.parquet(f"{output_path}/{name}")
        return _summarize_panel(
            name, spark.read.schema(df.schema).parquet(f"{output_path}/{name}")
        )

    panels = run_concurrently(
        spark, *(partial(write_panel, name) for name in Dashboard.PANELS)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panels)


def _summarize_panel(name: str, panel: DataFrame) -> DataFrame:
    coin, ts, value = map(F.col, _PANEL_SUMMARY_COLUMNS[name])
    panel = panel.withColumnRenamed("candle_direction", "direction")
    optional_cols = {"direction": "string", "position": "long"}
    return panel.select(
        lit(name).alias("panel"),
        coin.alias("coin"),
        ts.cast("timestamp").alias("shown_at"),
        value.alias("value"),
        *(
            F.col(col).cast(dtype)
            for col, dtype in optional_cols.items()
            if col in panel.columns
        ),
    )
