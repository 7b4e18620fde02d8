"""Tests for chains, feature unions, encoders, nested settings and persistence."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Binarizer
from pyspark.sql import functions as F

from cohortkit.ml import one_hot
from cohortkit.ml.compose import Chain, FeatureUnion
from cohortkit.ml.encoders import BrandModelEncoder, OrdinalEncoder
from cohortkit.ml.one_hot import OneHotEncoder
from cohortkit.ml.stage import Setting, BaseTransformer, get_settings, with_settings
from cohortkit.ml.steps import ConstantImputer, FeatureColumnSelector, FeatureProbe
from cohortkit.operators.columns import create_small_dataframe
from cohortkit.plans import encodings
from tests.support import get_physical_plan, collect_sorted_rows

PHONE_SCHEMA = (
    "device_id string, phone_brand string, device_model string, counts double"
)


class Shift(BaseTransformer):
    """Custom transformer that adds a constant to the `counts` column."""

    by = Setting("what is added to the counts")

    def _transform(self, dataset):
        return dataset.withColumn("counts", F.col("counts") + self.settings.by)


@pytest.fixture
def train(spark):
    return create_small_dataframe(
        spark,
        [("1", "ab", "c", 2.0), ("2", "a", "bc", None), ("3", None, "c", 0.0)],
        PHONE_SCHEMA,
    )


@pytest.fixture
def test(spark):
    return create_small_dataframe(
        spark, [("4", "ab", "new", 5.0), ("5", "AB", "c", None)], PHONE_SCHEMA
    )


def build_nested_chain() -> Chain:
    phone_chain = Chain(
        {
            "columns": FeatureColumnSelector(columns=["phone_brand", "device_model"]),
            "codes": BrandModelEncoder(),
        }
    )
    usage_chain = Chain(
        {"columns": FeatureColumnSelector(columns=["counts"]), "shift": Shift(by=1)}
    )
    return Chain(
        {
            "fill": ConstantImputer(),
            "union": FeatureUnion({"phone": phone_chain, "usage": usage_chain}),
        }
    )


def test_gets_and_overrides_nested_settings_by_name(train):
    chain = build_nested_chain()
    updated_chain = with_settings(
        chain, {"union__usage__shift__by": 10, "union__phone__codes__separator": "/"}
    )
    assert get_settings(chain)["union__usage__shift__by"] == 1
    assert get_settings(updated_chain)["union__usage__shift__by"] == 10
    assert collect_sorted_rows(chain.fit(train).transform(train)) == [
        ("1", 2, 1, 3.0),
        ("2", 1, 1, 0.0),
        ("3", 0, 0, 1.0),
    ]
    assert collect_sorted_rows(updated_chain.fit(train).transform(train)) == [
        ("1", 2, 2, 12.0),
        ("2", 1, 1, 9.0),
        ("3", 0, 0, 10.0),
    ]


@pytest.mark.parametrize(
    "name",
    ["nothing", "nothing__by", "union__usage__shift__much", "fill__value__deeper"],
)
def test_unknown_setting_raises(name):
    with pytest.raises(ValueError, match="no setting"):
        with_settings(build_nested_chain(), {name: 1})


def test_stages_interoperate_with_spark_ml(train):
    chain = Chain(
        {
            "fill": ConstantImputer(),
            "busy": Binarizer(inputCol="counts", outputCol="busy"),
        }
    )
    pipeline = Pipeline(
        stages=[Shift(by=1), with_settings(chain, {"busy__threshold": 2.0})]
    )
    assert collect_sorted_rows(
        pipeline.fit(train).transform(train).select("device_id", "busy")
    ) == [("1", 1), ("2", 0), ("3", 0)]


def test_nested_feature_unions_avoid_joins(train):
    inner_union = FeatureUnion(
        {"all": FeatureColumnSelector(), "shifted": Shift(by=1)},
        weights={"shifted": 2.0},
    )
    counts_df = train.select("device_id", "counts")
    outer_union = FeatureUnion(
        {"inner": inner_union, "plain": FeatureColumnSelector()},
        weights={"inner": 10.0},
    )
    features_df = outer_union.fit(counts_df).transform(counts_df)
    assert features_df.columns == [
        "device_id",
        "inner__all__counts",
        "inner__shifted__counts",
        "plain__counts",
    ]
    assert collect_sorted_rows(features_df)[0] == ("1", 20.0, 60.0, 2.0)
    assert "Join" not in get_physical_plan(features_df)


def test_feature_union_rejects_unknown_weight_keys_and_columns(spark, awkward_folder):
    with pytest.raises(ValueError, match="name no branch"):
        encodings.feature_union(spark, awkward_folder, {"all": []}, {"typo": 1.0})
    with pytest.raises(ValueError, match="unknown columns"):
        encodings.feature_union(spark, awkward_folder, {"some": ["typo"]}, {})


def test_feature_probe_reports_stats_and_returns_input_unchanged(train):
    model = FeatureProbe().fit(train)
    assert (model.n_rows, model.feature_types["counts"], len(model.feature_types)) == (
        3,
        "double",
        3,
    )
    assert model.transform(train) is train


def test_fail_on_unseen_rejects_unseen_values_but_allows_nulls(train, test):
    model = OrdinalEncoder(columns=["phone_brand"], fail_on_unseen=True).fit(train)
    assert collect_sorted_rows(model.transform(train).select("phone_brand")) == [
        (-1,),
        (0,),
        (1,),
    ]
    with pytest.raises(Exception, match="not seen in training: AB"):
        model.transform(test).collect()


def test_ordinal_encoder_sorts_numbers_numerically(spark):
    df = create_small_dataframe(spark, [(10,), (2,), (-1,)], "n int").withColumn(
        "code", F.col("n")
    )
    assert collect_sorted_rows(
        OrdinalEncoder(columns=["code"]).fit(df).transform(df)
    ) == [(-1, 0), (2, 1), (10, 2)]


def test_one_hot_sorts_columns_and_encodes_unseen_values_as_zeros(train, test):
    wide_df = (
        OneHotEncoder(columns=["phone_brand", "device_model", "counts"])
        .fit(train)
        .transform(test)
    )
    assert wide_df.columns[1:] == [
        "counts",
        "device_model=bc",
        "device_model=c",
        "phone_brand=a",
        "phone_brand=ab",
    ]
    assert collect_sorted_rows(wide_df) == [
        ("4", 5.0, 0.0, 0.0, 0.0, 1.0),
        ("5", None, 0.0, 1.0, 0.0, 0.0),
    ]


def test_one_hot_resolves_case_insensitive_column_name_collisions(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        list(enumerate(["ACME", "Acme", "acme", "acme#2"])),
        "id int, brand string",
    )
    OneHotEncoder(columns=["brand"]).fit(df).transform(df).write.parquet(
        str(tmp_path / "wide")
    )
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert wide_df.columns == [
        "id",
        "brand=ACME",
        "brand=Acme#3",
        "brand=acme#4",
        "brand=acme#2",
    ]
    assert collect_sorted_rows(wide_df) == [
        (0, 1, 0, 0, 0),
        (1, 0, 1, 0, 0),
        (2, 0, 0, 1, 0),
        (3, 0, 0, 0, 1),
    ]


def test_one_hot_queries_name_columns_by_category_value(spark, awkward_folder):
    wide_df = encodings.one_hot_labels(spark, awkward_folder, wide=True)
    assert wide_df.columns == [
        "app_id",
        "label_id=100",
        "label_id=2",
        "label_id=30",
        "label_id=31",
        "label_id=7",
    ]
    devices_df = encodings.one_hot(spark, awkward_folder)
    assert {name.partition("=")[0] for name in devices_df.columns} == {
        "split",
        "device_id",
        "event_count",
        "phone_brand",
    }
    matched_df = devices_df.filter(
        F.col("phone_brand=ab") + F.col("phone_brand=😀") == 1
    )
    assert collect_sorted_rows(matched_df.select("device_id", "event_count")) == [
        ("-7", 1.0),
        ("10", 0.0),
        ("13", 0.0),
    ]


def test_one_hot_supports_sparse_output_above_column_limit(train, monkeypatch):
    monkeypatch.setattr(one_hot, "MAX_WIDE_COLUMNS", 1)
    model = OneHotEncoder(columns=["phone_brand"]).fit(train)
    with pytest.raises(ValueError, match="cells"):
        model.transform(train)
    assert model.cells(train).count() == 2


def test_one_hot_sparse_fallback_matches_wide_output(
    spark, awkward_folder, monkeypatch
):
    wide_df = encodings.one_hot(spark, awkward_folder)
    monkeypatch.setattr(one_hot, "MAX_WIDE_COLUMNS", 2)
    sparse_df = encodings.one_hot(spark, awkward_folder)
    id_columns = ["split", "device_id"]
    expected_df = wide_df.unpivot(id_columns, None, "feature_name", "cell").filter(
        "cell != 0"
    )
    expected_df = expected_df.withColumn(
        "feature_name", F.substring_index("feature_name", "#", 1)
    )
    assert collect_sorted_rows(
        sparse_df.select(expected_df.columns).dropna(subset="cell")
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        sparse_df.select(id_columns).distinct()
    ) == collect_sorted_rows(wide_df.select(id_columns))
