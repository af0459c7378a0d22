"""End-to-end pipeline for one environment, from landed files to enriched tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeladder.plans.environment import Environment
from lakeladder.plans.stages import conform_all, enrich_all
from lakeladder.rules import ConformRule, JoinRule
from lakeladder.session import run_in_parallel
from lakeladder.shop.bronze import ingest_rules, load_file_tables
from lakeladder.shop.rules import conform_rules, join_rules
from lakeladder.shop.silver import shop_fills
from lakeladder.streaming.ingest import ingest_all


def run_pipeline(
    env: Environment,
    landing_path: str,
    source: str,
    *,
    seed: int = 0,
    conform: Sequence[ConformRule] | None = None,
    joins: Sequence[JoinRule] | None = None,
    incremental: bool = False,
) -> dict[str, DataFrame]:
    """Load bronze, conform and fill silver, enrich, and return the enriched tables by name.

    ``conform`` and ``joins`` override the shop's rule files. With ``incremental``, only
    the new loads of the streamed tables are conformed.

    If a stage fails, downstream stages do not run. To recover, rerun the pipeline: streams resume
    from their checkpoints, and all other writes are atomic.
    """
    conform = conform_rules(env) if conform is None else conform
    joins = join_rules(env) if joins is None else joins
    run_in_parallel(
        env.spark,
        [
            lambda: ingest_all(env.warehouse, ingest_rules(env, landing_path)),
            lambda: load_file_tables(env, source, seed=seed, single_pass=True),
        ],
    )
    conform_all(env.warehouse, conform, shop_fills(seed), incremental=incremental)
    return enrich_all(env.warehouse, joins)
