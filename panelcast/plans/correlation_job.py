"""The market-correlation batch job and its building blocks.

Flow (each arrow is a lazy DataFrame step, each box ends in a write)::

    company -> float -> resample (bins, sums, fill) -> [bucketed Parquet store]
    store -> read back -> pair with market (broadcast) -> rolling correlation
          -> complete windows only -> float -> [CSV ordered by bucket, company, date]

Shuffles: the company panel is shuffled once by ``(company, chunk)`` to
resample it and once more after the store is read back to window it; the
market, one row per date, is broadcast after its size and uniqueness are
checked. The store write cuts the lineage between the two halves, so a lost
executor in the second half never recomputes the first.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.frequency import Frequency, frequency
from panelcast.operators.align import join_small
from panelcast.operators.buckets import bucket_count_value, bucket_of
from panelcast.operators.resample import ORD, Fill, bin_sums, filled_name, resample
from panelcast.operators.rolling import rolling_corr
from panelcast.session import shared_dir
from panelcast.sources.export import export_csv
from panelcast.sources.store import BUCKET_COL, fingerprint, holds, read_manifest, read_store, write_source, write_store
from panelcast.sources.tables import check_unique_dates

TWO_YEARS = 2 * 262  # business days in the trailing correlation window
MARKET = "__market"


@dataclass
class JobOutput:
    """Locations written by a job run and its result read back from the CSV."""

    store_dir: str
    csv_dir: str
    n_buckets: int
    result: DataFrame
    reused_store: bool = False


def market_bins(market: DataFrame, freq: Frequency, mode: str, time_col: str = "date", value: str = "returns",
                out_col: str = MARKET) -> DataFrame:
    """The market on the panel's bins: same-date values, or sums of non-null values per bin.

    ``mode="date"`` keeps the market row whose time equals the bin label (rows
    on other days are ignored); ``mode="sum"`` sums each bin's values, null
    when the bin has none.
    """
    if mode == "date":
        return market.select(F.col(time_col), F.col(value).cast("double").alias(out_col))
    binned = bin_sums(market, freq, [], time_col, [value])
    labelled = freq.attach_label(binned, ORD, time_col)
    return labelled.select(F.col(time_col), F.col(value).alias(out_col))


def correlate_panel(dense: DataFrame, market_on_bins: DataFrame, freq: Frequency, window: int,
                    value_cols: Sequence[str] = ("returns",), keys: Sequence[str] = ("companyid",),
                    time_col: str = "date", market_rows: int | None = None, complete_only: bool = True,
                    require_all: bool = True) -> DataFrame:
    """Rolling correlation of each value column of a dense panel with the market.

    ``dense`` has one row per key and bin (as stored); bin ordinals are
    recomputed from the labels. With ``complete_only`` only rows whose every
    correlation exists are kept (``require_all=False`` keeps rows with any).
    """
    freq = frequency(freq)
    aligned = join_small(dense, market_on_bins, [time_col], "left", market_rows)
    if ORD not in aligned.columns:
        aligned = freq.attach_ordinal(aligned, time_col, ORD)
    corr = rolling_corr(aligned, list(keys), ORD, list(value_cols), MARKET, window).drop(ORD, MARKET)
    if complete_only:
        conds = [F.col(v).isNotNull() for v in value_cols]
        cond = conds[0]
        for c in conds[1:]:
            cond = (cond & c) if require_all else (cond | c)
        corr = corr.where(cond)
    return corr


def correlations(company: DataFrame, market: DataFrame, freq="B", strategy=Fill.LINEAR, window: int = TWO_YEARS,
                 value_cols: Sequence[str] = ("returns",), market_mode: str = "date", narrow: bool = True,
                 market_rows: int | None = None, keys: Sequence[str] = ("companyid",), beside: Sequence[Fill] = (),
                 require_all: bool = True) -> DataFrame:
    """The job's result without the store and export: complete-window correlations as float.

    Filled values are narrowed to float exactly as the store keeps them, so
    this equals what the job computes from its stored panel. Strategies in ``beside`` go through
    the same resample and windows and add a column each. ``require_all=False`` keeps rows with
    any correlation.
    """
    freq = frequency(freq)
    dense = resample(company, freq, strategy, keys, value_cols=value_cols, keep_ordinal=True, beside=beside)
    value_cols = [*value_cols, *[filled_name(v, how) for how in beside for v in value_cols]]
    if narrow:
        dense = dense.select(*keys, "date", ORD, *[F.col(v).cast("float").alias(v) for v in value_cols])
    mk = market_bins(market, freq, market_mode)
    corr = correlate_panel(dense, mk, freq, window, value_cols, keys, market_rows=market_rows, require_all=require_all)
    return corr.select(*keys, "date", *[F.col(v).cast("float").alias(v) for v in value_cols])


def store_settings(freq="B", strategy=Fill.LINEAR, value_cols: Sequence[str] = ("returns",)) -> str:
    """How a stored panel was filled, as its manifest states it."""
    return f"{frequency(freq).name} {Fill(strategy).value} {','.join(value_cols)}"


def build_store(company: DataFrame, store_dir: str, freq="B", strategy=Fill.LINEAR,
                value_cols: Sequence[str] = ("returns",), n_buckets: int | None = None,
                source: tuple[int, str] | None = None, keep_source: bool = False) -> int:
    """Resample the company panel and replace the bucketed store with it; return the bucket count.

    ``keep_source`` also keeps the company rows by bucket, for later refreshes.
    """
    freq = frequency(freq)
    if n_buckets is None:
        n_buckets = bucket_count_value(company)
    dense = resample(company, freq, strategy, value_cols=value_cols)
    dense = dense.select("companyid", "date", *[F.col(v).cast("float").alias(v) for v in value_cols])
    write_store(dense, store_dir, n_buckets, source=source or fingerprint(company), settings=store_settings(freq, strategy, value_cols))
    if keep_source:
        write_source(company, store_dir, n_buckets)
    return n_buckets


def result_schema(value_cols: Sequence[str] = ("returns",)) -> str:
    return "companyid bigint, date date, " + ", ".join(f"{v} float" for v in value_cols)


def store_schema(value_cols: Sequence[str]) -> str:
    return f"{result_schema(value_cols)}, {BUCKET_COL} int"


def run_correlation_job(company: DataFrame, market: DataFrame, out_dir: str, freq="B", strategy=Fill.LINEAR,
                        window: int = TWO_YEARS, value_cols: Sequence[str] = ("returns",), market_mode: str = "date",
                        reuse_store: bool = False, csv_name: str = "result_corr.csv",
                        market_checked_rows: int | None = None, store_dir: str | None = None) -> JobOutput:
    """Run the whole batch job: store the filled panel bucketed, then correlate and export.

    ``company`` and ``market`` are cleaned inputs (see
    :mod:`panelcast.sources.tables`). The market is checked for repeated dates
    before anything is written. With ``reuse_store`` a complete store built
    from the same company rows in the same way is read instead of rebuilt (a
    restart after a stop between the two writes). ``store_dir`` names a store
    outside ``out_dir``.
    """
    spark = company.sparkSession
    freq = frequency(freq)
    market_rows = market_checked_rows if market_checked_rows is not None else check_unique_dates(market)
    store_dir, csv_dir = store_dir or f"{out_dir}/store/company_data", f"{out_dir}/store/{csv_name}"

    source = fingerprint(company)
    manifest = read_manifest(spark, store_dir) if reuse_store else None
    reused = holds(manifest, source, store_settings(freq, strategy, value_cols))
    n_buckets = int(manifest["buckets"]) if reused else build_store(company, store_dir, freq, strategy, value_cols, source=source)

    stored = read_store(spark, store_dir, store_schema(value_cols))
    mk = market_bins(market, freq, market_mode)
    corr = correlate_panel(stored, mk, freq, window, value_cols, market_rows=market_rows)
    result = corr.select("companyid", "date", *[F.col(v).cast("float").alias(v) for v in value_cols],
                         bucket_of("companyid", n_buckets).alias(BUCKET_COL))
    cols = ["companyid", "date", *value_cols]
    # The ordered export samples its input to find range boundaries and then
    # reads it again; checkpointing (in the session's shared checkpoint folder)
    # computes the correlations once and cuts the lineage before the sort.
    shared_dir(spark)
    result = result.checkpoint(eager=True)
    export_csv(result, csv_dir, [BUCKET_COL, "companyid", "date"], cols)
    return JobOutput(store_dir, csv_dir, n_buckets, read_result_csv(spark, csv_dir, value_cols), reused)


def read_result_csv(spark: SparkSession, csv_dir: str, value_cols: Sequence[str] = ("returns",)) -> DataFrame:
    return spark.read.schema(result_schema(value_cols)).option("header", True).csv(csv_dir)
