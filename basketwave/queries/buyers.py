"""Yearly reports on buyer and shopper behaviour."""

from pyspark.sql import DataFrame, SparkSession

from basketwave.analyses import assortment, buyers, shopping
from basketwave.operators.axes import estimate_buyer_workload, get_position_purchases
from basketwave.operators.workload import Workload
from basketwave.queries.defaults import MAIN_PANEL
from basketwave.sources.warehouse import Warehouse


def load_purchases_and_sample(tables: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Load the inputs for the yearly analyses: purchases by position and the main panel's yearly samples."""
    return get_position_purchases(
        tables["movements"], tables["axis_movement"]
    ), buyers.get_yearly_sample(tables, MAIN_PANEL)


def estimate_yearly_workload(tables: Warehouse) -> Workload:
    """Estimate the data volume that the yearly analyses aggregate by household."""
    return estimate_buyer_workload(tables["movements"], tables["axis_movement"])


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each position's buyers by purchase frequency."""
    tables = Warehouse.from_folder(spark, data_dir)
    return buyers.compute_trip_frequencies(
        *load_purchases_and_sample(tables), estimate_yearly_workload(tables)
    )


def cumulative_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's cumulative penetration by month."""
    tables = Warehouse.from_folder(spark, data_dir)
    return buyers.compute_cumulative_penetration(
        *load_purchases_and_sample(tables), estimate_yearly_workload(tables)
    )


def buyer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's new, retained and lost buyers, with their spend."""
    tables = Warehouse.from_folder(spark, data_dir)
    return buyers.compute_buyer_flows(
        *load_purchases_and_sample(tables), estimate_yearly_workload(tables)
    )


def buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of a position's buyers who also bought each other position in the category."""
    tables = Warehouse.from_folder(spark, data_dir)
    return buyers.duplication(
        *load_purchases_and_sample(tables), estimate_yearly_workload(tables)
    )


def heavy_light_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each position's buyers into heavy, medium and light, with each segment's share of spend."""
    tables = Warehouse.from_folder(spark, data_dir)
    return buyers.segment_buyers_by_spend(
        *load_purchases_and_sample(tables), workload=estimate_yearly_workload(tables)
    )


def brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's share of its buyers' category spend."""
    tables = Warehouse.from_folder(spark, data_dir)
    return buyers.loyalty(
        tables["movements"],
        tables["axis_movement"],
        buyers.get_yearly_sample(tables, MAIN_PANEL),
    )


def brand_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend that switched between each pair of brands year over year."""
    tables = Warehouse.from_folder(spark, data_dir)
    return buyers.compute_brand_switching(
        *load_purchases_and_sample(tables),
        tables["axis_data"],
        estimate_yearly_workload(tables)
    )


def trial_and_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyers and time to repeat for each position's monthly cohorts of first-time buyers."""
    tables = Warehouse.from_folder(spark, data_dir)
    return buyers.compute_trial_cohorts(
        get_position_purchases(tables["movements"], tables["axis_movement"])
    )


def trip_basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of product groups bought on the same trip."""
    tables = Warehouse.from_folder(spark, data_dir)
    return shopping.compute_basket_affinity(tables["movements"], tables["articles"])


def shopper_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many of a retailer's shoppers buy a position there, and how much of their spend goes elsewhere."""
    tables = Warehouse.from_folder(spark, data_dir)
    sample = buyers.get_yearly_sample(tables, MAIN_PANEL)
    return shopping.conversion(
        tables["movements"], tables["axis_movement"], tables["axis_members"], sample
    )


def assortment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the ten articles per position with the highest incremental buyer reach."""
    tables = Warehouse.from_folder(spark, data_dir)
    return assortment.select_articles_by_greedy_reach(
        *load_purchases_and_sample(tables),
        picks=10,
        workload=estimate_yearly_workload(tables)
    )
