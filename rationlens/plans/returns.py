"""Jobs that process the states' annual returns."""

from pyspark.sql import DataFrame, SparkSession

from rationlens.operators import returns
from rationlens.operators.households import with_households
from rationlens.operators.leakage import reconcile_state_totals
from rationlens.operators.panel import get_latest_amounts
from rationlens.operators.partitioning import repartition_scan_if_needed
from rationlens.sources.scratch import new_scratch_path
from rationlens.sources.sinks import replace_table
from rationlens.sources.tables import read_panel, read_table


def resolve_return_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each return file's headers to the state column and to each year's allocation and offtake columns."""
    return returns.parse_header_columns(read_table(spark, data_dir, "annual_returns"))


def unpivot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all returns to one row per line and fiscal year, keeping the source file and line number."""
    return returns.long_returns(_read_repartitioned_returns(spark, data_dir))


def first_return_per_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the returns by state and year. Earlier files take precedence; later files only fill gaps."""
    return returns.get_first_return_per_state_year(
        _read_repartitioned_returns(spark, data_dir)
    )


def return_conflicts(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Find conflicting values across returns before deduplication, such as those from swapped or revised states."""
    return returns.find_conflicting_values(
        _read_repartitioned_returns(spark, data_dir), tolerance
    )


def check_return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each return's total row with the sum of its state rows."""
    return returns.reconcile_column_totals(_read_repartitioned_returns(spark, data_dir))


def prepare_state_years(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one cleaned row per state and base year common to all returns, joined with the state's household count."""
    common_state_years = returns.get_common_state_years(
        read_table(spark, data_dir, "annual_returns")
    )
    state_years = with_households(
        common_state_years, read_table(spark, data_dir, "household_sheet")
    ).drop("defaulted")
    return replace_table(state_years, output or new_scratch_path(spark, "state_years"))


def reconcile_panel_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly district reports with the annual state returns."""
    return reconcile_state_totals(
        get_latest_amounts(read_panel(spark, data_dir)),
        first_return_per_state_year(spark, data_dir),
    )


def _read_repartitioned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annual returns, repartitioning if needed, for jobs that parse every cell."""
    return repartition_scan_if_needed(read_table(spark, data_dir, "annual_returns"))
