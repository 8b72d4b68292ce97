"""The star schema as a graph of models over one set of sources.

``StarSchema`` builds each model once, in dependency order, on first use. Intermediate models
that several later models read are stored once: aggregate stages pass through ``materialize`` (a
Parquet lineage cut by default, a stage table in a build), and models ending in a surrogate key
reuse the rows the key operator stored. Keys are therefore computed once, later models start from
stored rows, and the logical plans stay small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chronomart.plans import intermediary, mart, semantic, staging
from chronomart.session import cut_lineage
from chronomart.sources.reader import Sources
from chronomart.sources.static import dim_countries, dim_date

Materializer = Callable[[str, DataFrame], DataFrame]

# The published outputs in dependency order, with how each is published.
OUTPUTS: list[tuple[str, str]] = [
    ("dim_countries", "table"),
    ("dim_date", "table"),
    ("stg_customers_created", "view"),
    ("stg_customer_profiles_history", "view"),
    ("stg_customers_domain_groups_bridge", "view"),
    ("stg_domains_history", "view"),
    ("int_customers_history", "view"),
    ("int_customers", "view"),
    ("int_customers_domain_groups_history_bridge", "view"),
    ("int_customers_domain_groups_bridge", "view"),
    ("int_domains", "view"),
    ("dim_customers_history", "table"),
    ("dim_customers_domain_groups_history_bridge", "table"),
    ("dim_customers_domain_groups_bridge", "table"),
    ("dim_product_specs", "table"),
    ("fact_domains", "table"),
    ("dim_customers", "table"),
    ("cube_customers_snapshots_last_24m", "table"),
    ("snapshot_metrics_last_24m", "view"),
]

# Intermediate results that are materialised once because several models read them. Models that end in
# a surrogate key (customer versions, group keys, the history bridge, the domain states) need not be listed:
# the key operator already stores their rows, and what follows it is a narrow join with a broadcast.
STAGES: tuple[str, ...] = ()


def checkpointing(name: str, df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def passthrough(name: str, df: DataFrame) -> DataFrame:
    return df


class StarSchema:
    """Lazily built models of one build; each property is one published output."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        build_ts: dt.datetime | None = None,
        materialize: Materializer = checkpointing,
        publish: Materializer = passthrough,
        months: int = 24,
    ):
        self.spark = spark
        self.sources = sources
        self.build_ts = build_ts
        self.materialize = materialize
        self.publish = publish
        self.months = months
        self._memo: dict[str, DataFrame] = {}
        self.stages: tuple[str, ...] = STAGES
        self.preload: Callable[[str], DataFrame | None] = lambda name: None

    def _model(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            stored = self.preload(name)
            if stored is not None:
                self._memo[name] = stored
                return stored
            df = build()
            if name in self.stages:
                df = self.materialize(name, df)
            self._memo[name] = self.publish(name, df) if name in dict(OUTPUTS) else df
        return self._memo[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    # static dimensions
    @property
    def dim_countries(self) -> DataFrame:
        return self._model("dim_countries", lambda: dim_countries(self.spark))

    @property
    def dim_date(self) -> DataFrame:
        return self._model("dim_date", lambda: dim_date(self.spark))

    # staging
    @property
    def stg_customers_created(self) -> DataFrame:
        return self._model(
            "stg_customers_created", lambda: staging.stg_customers_created(self.sources.membership)
        )

    @property
    def stg_customer_profiles_history(self) -> DataFrame:
        return self._model(
            "stg_customer_profiles_history",
            lambda: staging.with_profile_texts(self.profile_states, self.dim_countries).select(*staging.PROFILE_COLUMNS),
        )

    @property
    def profile_states(self) -> DataFrame:
        return self._model(
            "profile_states",
            # Placed by customer, as their versions are joined by it next.
            lambda: staging.profile_states(self.sources.profile.repartition("user_id")),
        )

    @property
    def stg_customers_domain_groups_bridge(self) -> DataFrame:
        return self._model(
            "stg_customers_domain_groups_bridge",
            lambda: staging.stg_customers_domain_groups_bridge(self.sources.domain_group),
        )

    @property
    def stg_domains_history(self) -> DataFrame:
        return self._model(
            "stg_domains_history",
            lambda: staging.stg_domains_history(self.sources.domain_versions),
        )

    @property
    def domain_group_keys(self) -> DataFrame:
        return self._model(
            "domain_group_keys",
            lambda: intermediary.domain_group_keys(staging.domain_group_spans(self._domain_rows)),
        )

    @property
    def _domain_rows(self) -> DataFrame:
        """Rows with the first start and last end of every domain state: the states, if a build has stored them.

        Otherwise the source rows, as collapsing them for each model that reads them would move them each time.
        """
        return self._memo.get("stg_domains_history", self.sources.domain_versions)

    # intermediary
    @property
    def int_customers_history(self) -> DataFrame:
        return self._model(
            "int_customers_history",
            lambda: intermediary.int_customers_history(
                self.stg_customers_created, self.profile_states, self.dim_countries
            ),
        )

    @property
    def int_customers(self) -> DataFrame:
        return self._model(
            "int_customers", lambda: intermediary.int_customers(self.int_customers_history)
        )

    @property
    def int_customers_domain_groups_history_bridge(self) -> DataFrame:
        return self._model(
            "int_customers_domain_groups_history_bridge",
            lambda: intermediary.int_customers_domain_groups_history_bridge(
                self.stg_customers_domain_groups_bridge,
                self.domain_group_keys,
                self.int_customers_history,
            ),
        )

    @property
    def int_customers_domain_groups_bridge(self) -> DataFrame:
        return self._model(
            "int_customers_domain_groups_bridge",
            lambda: intermediary.int_customers_domain_groups_bridge(
                self.int_customers_domain_groups_history_bridge
            ),
        )

    @property
    def int_domains(self) -> DataFrame:
        return self._model(
            "int_domains",
            lambda: intermediary.int_domains(
                self._domain_rows,
                self.domain_group_keys,
                self.int_customers_domain_groups_history_bridge,
            ),
        )

    # mart
    @property
    def dim_customers_history(self) -> DataFrame:
        return self._model(
            "dim_customers_history",
            lambda: mart.dim_customers_history(self.int_customers_history, self.build_ts),
        )

    @property
    def dim_customers_domain_groups_history_bridge(self) -> DataFrame:
        return self._model(
            "dim_customers_domain_groups_history_bridge",
            lambda: mart.dim_customers_domain_groups_history_bridge(
                self.int_customers_domain_groups_history_bridge, self.build_ts
            ),
        )

    @property
    def dim_customers_domain_groups_bridge(self) -> DataFrame:
        return self._model(
            "dim_customers_domain_groups_bridge",
            lambda: mart.dim_customers_domain_groups_bridge(
                self.int_customers_domain_groups_bridge, self.build_ts
            ),
        )

    @property
    def dim_product_specs(self) -> DataFrame:
        return self._model(
            "dim_product_specs", lambda: mart.dim_product_specs(self.int_domains, self.build_ts)
        )

    @property
    def fact_domains(self) -> DataFrame:
        return self._model(
            "fact_domains",
            lambda: mart.fact_domains(self.int_domains, self.dim_product_specs, self.build_ts),
        )

    @property
    def dim_customers(self) -> DataFrame:
        return self._model(
            "dim_customers",
            lambda: mart.dim_customers(
                self.int_customers,
                self.dim_customers_domain_groups_bridge,
                self.fact_domains,
                self.build_ts,
            ),
        )

    @property
    def cube_customers_snapshots_last_24m(self) -> DataFrame:
        return self._model(
            "cube_customers_snapshots_last_24m",
            lambda: mart.cube_customers_snapshots(
                self.fact_domains,
                self.dim_customers_domain_groups_history_bridge,
                self.dim_customers_history,
                self.dim_product_specs,
                self.months,
            ),
        )

    @property
    def snapshot_metrics_last_24m(self) -> DataFrame:
        return self._model(
            "snapshot_metrics_last_24m",
            lambda: semantic.snapshot_metrics(self.cube_customers_snapshots_last_24m),
        )
