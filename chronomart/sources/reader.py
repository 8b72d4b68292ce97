"""Scan the raw sources with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.sources.schemas import SOURCE_SCHEMAS

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)


class SourceSchemaError(ValueError):
    """A source lacks a declared column or stores it with another type."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema and return the declared columns in order."""
    declared = SOURCE_SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source; fail on a missing column or a type mismatch, keep every row.

    The file schema comes from the Parquet footer, so the check costs no data scan; the scan
    itself keeps filter pushdown and column pruning.
    """
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source {name!r}; expected one of {SOURCE_NAMES}")
    return validate_schema(spark.read.parquet(source_path(source_dir, name)), name)


@dataclass(frozen=True)
class Sources:
    """The four raw sources of one build."""

    membership: DataFrame
    profile: DataFrame
    domain_group: DataFrame
    domain_versions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "aspnet_membership": self.membership,
            "aspnet_profile": self.profile,
            "domain_group": self.domain_group,
            "domain_versions": self.domain_versions,
        }


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(
        membership=read_source(spark, source_dir, "aspnet_membership"),
        profile=read_source(spark, source_dir, "aspnet_profile"),
        domain_group=read_source(spark, source_dir, "domain_group"),
        domain_versions=read_source(spark, source_dir, "domain_versions"),
    )


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Wrap in-memory frames (already shaped like the sources) after checking their schemas."""
    checked = {name: validate_schema(frames[name], name) for name in SOURCE_NAMES}
    return Sources(
        membership=checked["aspnet_membership"],
        profile=checked["aspnet_profile"],
        domain_group=checked["domain_group"],
        domain_versions=checked["domain_versions"],
    )
