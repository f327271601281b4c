"""Feature engineering jobs for labelled flows. All transformations are fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_if,
    lit,
    posexplode,
    size,
    struct,
    transform,
    zip_with,
)

from flowsift.detectors import selection
from flowsift.functions.values import (
    columns_to_array,
    typed_literal,
    finite_or_null,
    has_usable_features,
    is_finite,
)
from flowsift.operators import smote, splits
from flowsift.operators.dedup import deduplicate_flows
from flowsift.operators.joins import lookup_join_materialized
from flowsift.operators.labels import with_attack_family
from flowsift.operators.long_form import feature_slots
from flowsift.operators.neighbours import nearest_neighbours
from flowsift.operators.preprocessing import (
    Preprocessor,
    index_categories,
    feature_schema,
    fit_bounds,
    scaled,
)
from flowsift.plans.inputs import read_usable_flows, read_split, read_taxonomy
from flowsift.schemas import CATEGORICAL, NUMERIC
from flowsift.sources.feature_store import FeatureStore
from flowsift.sources.tables import (
    read_table,
    create_small_df,
    stage,
    write_csv,
    write_json,
    write_table,
)
from flowsift.storage import job_dir, materialize

__all__ = [
    "fit_preprocessor",
    "apply_preprocessor",
    "minmax_scale",
    "one_hot_encode",
    "smote_balance",
    "smote_families",
    "rare_attack_neighbours",
    "select_features_importance",
    "select_features_recursive",
    "prepare_features",
    "prepare_balanced_features",
]

RARE_FAMILIES = ("R2L", "U2R")


def _write_feature_schema(
    spark: SparkSession, data_dir: str, output_root: str
) -> DataFrame:
    return write_table(
        feature_schema(read_usable_flows(spark, data_dir, "train")),
        f"{output_root}/feature_schema",
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit scaling bounds and category vocabularies, and write them as an ordered feature schema."""
    return _write_feature_schema(spark, data_dir, job_dir(spark, out_dir)).drop(
        "dataset_id", "dataset_version"
    )


def apply_preprocessor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schema_dir: str | None = None,
) -> DataFrame:
    """Deduplicate live flows and vectorize them with the same preprocessing as the training data.

    Uses the feature schema in ``schema_dir``, or fits and writes one first. Flows with an
    invalid feature value are dropped and recorded in ``dropped_flows``.
    """
    output_root = job_dir(spark, out_dir)
    schema = (
        spark.read.parquet(schema_dir)
        if schema_dir
        else _write_feature_schema(spark, data_dir, output_root)
    )
    preprocessor = Preprocessor.from_schema(schema)
    flows = deduplicate_flows(
        read_table(spark, data_dir, "live_flows").withColumn(
            "usable", has_usable_features()
        )
    )
    write_json(
        flows.filter(~col("usable")).select("flow_id", "record_id"),
        f"{output_root}/dropped_flows",
    )
    valid_flows = flows.filter(col("usable") & lit(preprocessor.has_seen_rows))
    vectors = preprocessor.transform(
        valid_flows, "flow_id", preprocessor.n_unseen().alias("n_unseen")
    )
    return vectors.select("flow_id", "features", "n_unseen")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all flows' numeric features using the training bounds, and count out-of-range values."""
    bounds = fit_bounds(read_split(spark, data_dir, "train"), NUMERIC)
    out_of_range_flags = zip_with(
        columns_to_array(NUMERIC),
        typed_literal(list(bounds.values()), "array<array<double>>"),
        lambda value, bound: is_finite(value) & ~value.between(bound[0], bound[1]),
    )
    return read_table(spark, data_dir, "labelled_flows").select(
        "row_id",
        transform(scaled(bounds), lambda value: finite_or_null(value)).alias("scaled"),
        size(F.filter(out_of_range_flags, lambda flag: flag)).alias("n_outside"),
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each flow's protocol, service and flag using the training split's vocabulary.

    The encoding is sparse and the vocabulary stays in a DataFrame, so cardinality is not limited.
    """
    vocab = materialize(
        index_categories(read_split(spark, data_dir, "train"), CATEGORICAL)
    )
    flows = read_table(spark, data_dir, "labelled_flows").select("row_id", *CATEGORICAL)
    for column in CATEGORICAL:
        category_lookup = vocab.filter(col("source_column") == column).select(
            col("category").alias(column),
            struct("slot", "feature").alias(f"hot_{column}"),
        )
        flows = lookup_join_materialized(
            flows, category_lookup, [column], "left", spread_by=["row_id"]
        )
    active = array_compact(columns_to_array(f"hot_{column}" for column in CATEGORICAL))
    return flows.select(
        "row_id",
        lit(vocab.count()).alias("width"),
        active["slot"].alias("hot_slots"),
        active["feature"].alias("hot_names"),
    )


def _training_vectors(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Vectorize and stage the usable training flows, keeping ``label_col`` (``y`` or an attack family column)."""
    flows = read_usable_flows(spark, data_dir, "train")
    preprocessor = Preprocessor.fit(flows)
    if label_col != "y":
        flows = with_attack_family(flows, read_taxonomy(spark, data_dir))
    return stage(preprocessor.transform(flows, "row_id", label_col))


def _oversample(
    spark: SparkSession, data_dir: str, out_dir: str | None, label_col: str
) -> DataFrame:
    balanced = smote.balance(_training_vectors(spark, data_dir, label_col), label_col)
    stored = write_table(
        balanced, f"{job_dir(spark, out_dir)}/balanced_by_{label_col}", ["synthetic"]
    )
    return stored.filter("synthetic").withColumnRenamed("row_id", "seed_row_id")


def smote_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Balance normal and attack training flows with SMOTE, write the result and return the synthetic rows."""
    synthetic = _oversample(spark, data_dir, out_dir, "y")
    return synthetic.select(
        "synthetic_no", "y", "seed_row_id", "neighbour_row_id", "gap", "features"
    )


def smote_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Balance all five traffic families with SMOTE, write the result and return the synthetic rows."""
    synthetic = _oversample(spark, data_dir, out_dir, "family_code")
    return synthetic.select(
        "family_code",
        "synthetic_no",
        "seed_row_id",
        "neighbour_row_id",
        "gap",
        "features",
    )


def rare_attack_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest same-family neighbours of each rare attack in the training split."""
    flows = read_usable_flows(spark, data_dir, "train")
    rare_attacks = with_attack_family(flows, read_taxonomy(spark, data_dir))
    rare_attacks = rare_attacks.filter(col("attack_family").isin(*RARE_FAMILIES))
    vectors = materialize(
        Preprocessor.fit(flows).transform(rare_attacks, "row_id", "attack_family")
    )
    neighbours = nearest_neighbours(vectors, "attack_family", smote.N_NEIGHBOURS)
    exploded = neighbours.select(
        "*", posexplode("neighbours").alias("position", "neighbour")
    )
    return exploded.select(
        "row_id", (col("position") + 1).alias("place"), "attack_family", "neighbour.*"
    )


def _write_selected_features(
    spark: SparkSession, names: list[str], output_root: str
) -> None:
    write_csv(feature_slots(spark, names), f"{output_root}/selected_features")


def select_features_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute random forest importances for all candidate features and write the names of the top 25."""
    flows = read_usable_flows(spark, data_dir, "train")
    preprocessor, importances = selection.weigh_features(flows)
    names = preprocessor.names
    selected_slots = sorted(
        selection.by_importance(importances)[: selection.N_SELECTED]
    )
    new_slots = {slot: new_slot for new_slot, slot in enumerate(selected_slots)}
    _write_selected_features(
        spark, [names[slot] for slot in selected_slots], job_dir(spark, out_dir)
    )
    return create_small_df(
        spark,
        [
            (name, slot, importances[slot], slot in new_slots, new_slots.get(slot))
            for slot, name in enumerate(names)
        ],
        "feature string, slot int, importance double, selected boolean, new_slot int",
    )


def select_features_recursive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    step: int = selection.ELIMINATION_STEP,
) -> DataFrame:
    """Run cross-validated recursive feature elimination, dropping ``step`` per round, and write the best 25."""
    flows = read_usable_flows(spark, data_dir, "train")
    preprocessor = Preprocessor.fit(flows)
    names = preprocessor.names
    rounds = selection.eliminate(
        preprocessor.transform_compact(flows, "row_id", "y"), len(names), step
    )
    best = selection.best_round(rounds)
    selected = [names[slot] for slot in best.selected]
    _write_selected_features(spark, selected, job_dir(spark, out_dir))

    def summarize_round(round_no: int, result: selection.Elimination) -> tuple:
        remaining = [names[slot] for slot in sorted(result.ranked_slots)]
        return (
            round_no,
            len(remaining),
            remaining,
            result.cv_f1,
            result is best,
            selected if result is best else None,
        )

    return create_small_df(
        spark,
        [
            summarize_round(round_no, result)
            for round_no, result in enumerate(rounds, start=1)
        ],
        "round_no int, n_features int, feature_names array<string>, cv_f1 double, is_best boolean, "
        "selected array<string>",
    )


def build_feature_store(
    spark: SparkSession, data_dir: str, store_dir: str, strategy: str
) -> FeatureStore:
    """Split the training flows, fit a 25-feature preprocessor on subset 'train', and write every subset's vectors.

    ``strategy`` holds out validation rows at random ('stratified'), from the end of the file ('ordered')
    or not at all ('none').
    """
    assign_subsets = {
        "stratified": splits.with_stratified_subset,
        "ordered": splits.with_ordered_subset,
        "none": lambda df: df.withColumn("subset", lit("train")),
    }[strategy]
    # Re-read the table on each pass, because cached flows are many times larger than their source files.
    training = assign_subsets(read_usable_flows(spark, data_dir, "train"))
    preprocessor = selection.fit_narrow_preprocessor(
        training.filter(col("subset") == "train")
    )
    flows = training.unionByName(
        read_usable_flows(spark, data_dir, "test").withColumn("subset", lit("test"))
    )
    vectors = preprocessor.transform(flows, "row_id", "subset", "y")
    n_input = sum(
        read_split(spark, data_dir, split).count() for split in ("train", "test")
    )
    return FeatureStore.write(
        vectors,
        preprocessor,
        store_dir,
        strategy,
        rows_left_out=lambda n_output: n_input - n_output,
    )


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ordered: bool = False,
) -> DataFrame:
    """Split, scale, encode and select 25 features without leakage, and write the train, validation and test subsets.

    With ``ordered``, the validation set is the last 20% of the file instead of a stratified random 20% sample.
    """
    strategy = "ordered" if ordered else "stratified"
    store = build_feature_store(
        spark, data_dir, f"{job_dir(spark, out_dir)}/features", strategy
    )
    names = typed_literal(store.preprocessor.names, "array<string>")
    return store.rows.select(
        "row_id", "subset", "y", names.alias("feature_names"), "features"
    )


def prepare_balanced_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    step: int = selection.ELIMINATION_STEP,
) -> DataFrame:
    """Write balanced training features and a holdout that is not resampled, and summarize each subset and class.

    The holdout is split off first. The remaining rows are used to fit the scaling, balanced with SMOTE, and
    used to select 25 features by recursive elimination. Each synthetic row inherits its seed row's family.
    """
    store_dir = f"{job_dir(spark, out_dir)}/balanced_features"
    flows = splits.with_stratified_subset(
        read_usable_flows(spark, data_dir, "train"), held_out="holdout"
    )
    is_train = col("subset") == "train"
    preprocessor = Preprocessor.fit(flows.filter(is_train))
    flows = with_attack_family(flows, read_taxonomy(spark, data_dir))
    vectors = stage(
        preprocessor.transform(flows, "row_id", "y", "family_code", "subset"),
        ["subset"],
    )
    balanced = stage(
        smote.balance(vectors.filter(is_train), "y", inherit=["family_code", "subset"])
    )

    names = preprocessor.names
    best = selection.best_round(
        selection.eliminate(
            balanced.select("row_id", "y", "features"), len(names), step
        )
    )
    selected = [names[slot] for slot in best.selected]
    holdout = vectors.filter(~is_train).withColumn("synthetic", lit(False))
    combined = balanced.select(*holdout.columns).unionByName(holdout)
    combined = combined.withColumn("features", selection.only_slots(best.selected))
    n_dropped = read_split(spark, data_dir, "train").count() - vectors.count()
    store = FeatureStore.write(
        combined,
        preprocessor.narrowed_to(selected),
        store_dir,
        "stratified, balanced",
        n_dropped,
    )
    _write_selected_features(spark, selected, store_dir)

    return store.rows.groupBy("subset", "y").agg(
        count_if(~col("synthetic")).alias("n_original"),
        count_if("synthetic").alias("n_synthetic"),
        typed_literal(selected, "array<string>").alias("feature_names"),
        array(*(avg(col("features")[slot]) for slot in range(len(selected)))).alias(
            "feature_means"
        ),
        lit(best.cv_f1).alias("cv_f1"),
    )
