"""A warehouse defined as a DAG of models, each a plain function from DataFrames to a DataFrame."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cache, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from smeltery.plans.outcomes import Outcome, raise_on_failure, run_steps
from smeltery.plans.views import SqlView
from smeltery.session import prepare_session
from smeltery.sources import catalog
from smeltery.sources.files import join_path
from smeltery.sources.raw import Reader
from smeltery.sources.scratch import materialize, allocate_scratch_path
from smeltery.sources.tables import TableLayout, Table

DEFAULT_AS_OF = date(2024, 9, 30)

# User-facing tables.
SILVER, GOLD, KPI = "silver", "gold", "kpi"
PUBLIC_LAYERS = (SILVER, GOLD, KPI)
# Aggregates that are materialized because several models read them.
STAGING = "staging"
# Computed on read: a view is registered in the session; a step is only an input to other models.
VIEW, STEP = "view", "step"

# Audit column that propagates each row's load timestamp from a model's first input.
SOURCE_LOADED_AT = "source_loaded_at"


@dataclass(frozen=True)
class RunContext:
    """Run metadata shared by all tables in a build."""

    as_of: date
    started_at: datetime
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    def stamp(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Add the named audit columns."""
        has_lineage = SOURCE_LOADED_AT in df.columns
        audit_values = {
            "run_id": self.run_id,
            "loaded_at": self.started_at,
            SOURCE_LOADED_AT: col(SOURCE_LOADED_AT) if has_lineage else self.started_at,
            "created_at": self.started_at,
            "effective_date": self.started_at,
            "expiration_date": datetime(9999, 12, 31, tzinfo=UTC),
            "is_current": True,
        }
        audit_cols = (lit(audit_values[name]).alias(name) for name in columns)
        return df.select(*df.drop(SOURCE_LOADED_AT).columns, *audit_cols)


@dataclass(frozen=True)
class Model:
    """The definition of a table or view.

    ``inputs`` names the arguments to ``build``: other models, raw sources, ``'as_of'`` or
    ``'spark'``. ``stamps`` lists the table's audit columns. The last two fields apply only when a
    model is computed standalone, without a stored warehouse: a ``costly`` model is materialized to
    scratch storage if it is read more than once, and ``rereads`` indicates that ``build`` reads its
    inputs more than once.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    layer: str
    layout: TableLayout = TableLayout()
    stamps: Sequence[str] = ()
    costly: bool = False
    rereads: bool = False

    @property
    def is_stored(self) -> bool:
        """Whether a build writes the model to a table."""
        return self.layer not in (VIEW, STEP)


class Warehouse:
    """Models built from raw sources and stored at ``<target>/<layer>/<subject>_<model>``."""

    def __init__(
        self,
        spark: SparkSession,
        subject: str,
        models: Sequence[Model],
        sources: Reader,
        as_of: date,
        target: str | None = None,
        run_time: datetime | None = None,
    ):
        prepare_session(spark)
        self.spark = spark
        self.subject = subject
        self.models = {model.name: model for model in models}
        self.sources = sources
        self.run = RunContext(as_of, run_time or datetime.now(UTC))
        self.target = target or allocate_scratch_path(spark, subject)

    def full_name(self, name: str) -> str:
        """Return the subject-prefixed model name used in storage, the catalog and SQL."""
        return f"{self.subject}_{name}"

    def table(self, name: str) -> Table:
        """Return the ``Table`` describing a model's storage path and layout."""
        model = self.models[name]
        path = join_path(self.target, model.layer, self.full_name(name))
        return Table(self.spark, path, model.layout)

    def build(self, names: Iterable[str] | None = None) -> list[Outcome]:
        """Overwrite tables and register views for all models, or ``names`` and their dependencies.

        Each model reads its stored upstream tables. A failure skips only downstream models.
        """
        return self.rebuild(self._needs(names or self.models))

    def rebuild(self, names: Iterable[str]) -> list[Outcome]:
        """Build only the named models, in dependency order, from the currently stored tables."""
        selected = set(names)

        @cache
        def read_model(name: str) -> DataFrame:
            model = self.models[name]
            return (
                self.read(name)
                if model.is_stored
                else self._evaluate(model, read_model)
            )

        def build_model(name: str) -> None:
            model = self.models[name]
            if model.layer == VIEW:
                read_model(name).createOrReplaceTempView(self.full_name(name))
            elif model.is_stored:
                lineage_inputs = (
                    model.inputs[:1] if SOURCE_LOADED_AT in model.stamps else []
                )
                df = self._evaluate(
                    model,
                    lambda dep: (
                        self._traced(dep) if dep in lineage_inputs else read_model(dep)
                    ),
                )
                self.table(name).replace(self.stamped(name, df))

        dependencies = {
            name: sorted(selected & self._needs([name]).keys() - {name})
            for name in selected
        }
        return run_steps(
            self.spark,
            [name for name in self.models if name in selected],
            build_model,
            dependencies,
        )

    def built_from(self, name: str) -> list[str]:
        """Return the existing tables that depend on a model, directly or transitively."""
        return [
            candidate
            for candidate, model in self.models.items()
            if candidate != name and name in self._needs([candidate])
            if model.is_stored and self.table(candidate).exists()
        ]

    def read(self, name: str) -> DataFrame:
        """Read a stored table without its audit columns, or evaluate a view over stored tables."""
        model = self.models[name]
        if model.is_stored:
            return self.table(name).read().drop(*model.stamps)
        return self._evaluate(model, self.read)

    def compute(self, name: str) -> DataFrame:
        """Compute a model directly from the raw sources, without writing warehouse tables."""
        dependencies = self._needs([name])
        read_counts = Counter([name])
        to_materialize = set()
        for consumer in reversed([*TopologicalSorter(dependencies).static_order()]):
            model = self.models[consumer]
            if model.costly and read_counts[consumer] > 1:
                to_materialize.add(consumer)
            eval_count = 1 if consumer in to_materialize else read_counts[consumer]
            read_counts.update(
                dependencies[consumer] * eval_count * (2 if model.rereads else 1)
            )
        computed_dfs: dict[str, DataFrame] = {}

        def compute_model(model_name: str) -> None:
            df = self._evaluate(self.models[model_name], computed_dfs.__getitem__)
            computed_dfs[model_name] = (
                materialize(df) if model_name in to_materialize else df
            )

        raise_on_failure(
            run_steps(self.spark, dependencies, compute_model, dependencies)
        )
        return computed_dfs[name]

    def stamped(self, name: str, df: DataFrame) -> DataFrame:
        """Add a model's audit columns to ``df``."""
        return self.run.stamp(df, self.models[name].stamps)

    def store(self, name: str) -> DataFrame:
        """Overwrite one table with ``compute(name)`` and read it back."""
        self.table(name).replace(self.stamped(name, self.compute(name)))
        return self.read(name)

    def attach(self) -> None:
        """Register an existing warehouse's public tables and views as temporary views."""
        for name, model in self.models.items():
            if model.layer in (*PUBLIC_LAYERS, VIEW):
                df = self.table(name).read() if model.is_stored else self.read(name)
                df.createOrReplaceTempView(self.full_name(name))

    def register(self, prefix: str) -> None:
        """Register built tables, and the SQL views over them, in ``<prefix>_<layer>`` databases.

        The views are not materialized. They persist across sessions and reflect each later build
        once it is registered.
        """
        registered: dict[str, str] = {}
        for name in TopologicalSorter(self._needs(self.models)).static_order():
            model, table = self.models[name], self.table(name)
            database = f"{prefix}_{model.layer}"
            if model.layer in PUBLIC_LAYERS and table.exists():
                catalog.create_database(self.spark, database)
                folder = catalog.Folder(table.path, table.read().schema)
                catalog.register_external_table(self.spark, database, name, folder)
                registered[name] = catalog.quoted(database, name)
            elif isinstance(model.build, SqlView) and {*model.inputs} <= {
                *registered,
                "as_of",
            }:
                catalog.create_database(self.spark, database)
                view_name = catalog.quoted(database, self.full_name(name))
                query = model.build.over(registered, self.run.as_of)
                self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
                registered[name] = view_name

    def inventory(self, column: str, output_col: str) -> DataFrame:
        """Count rows and distinct ``column`` values (null if it is absent) per public table."""
        count_dfs = []
        for name, model in self.models.items():
            if model.layer in PUBLIC_LAYERS:
                df = self.read(name)
                distinct_count = (
                    count_distinct(column) if column in df.columns else lit(None)
                )
                count_dfs.append(
                    df.select(
                        lit(model.layer).alias("layer"),
                        lit(self.full_name(name)).alias("model"),
                        count("*").alias("row_count"),
                        distinct_count.cast("bigint").alias(output_col),
                    )
                )
        return reduce(DataFrame.union, count_dfs)

    def lineage(self, column: str, output_col: str) -> DataFrame:
        """Count rows and distinct ``column`` values per lineage-tracked table, load and build."""
        count_dfs = [
            self.table(name)
            .read()
            .groupBy(
                lit(self.full_name(name)).alias("model"), SOURCE_LOADED_AT, "created_at"
            )
            .agg(
                count("*").alias("row_count"), count_distinct(column).alias(output_col)
            )
            for name, model in self.models.items()
            if SOURCE_LOADED_AT in model.stamps
        ]
        return reduce(DataFrame.union, count_dfs)

    def _traced(self, name: str) -> DataFrame:
        """Read a stored table, keeping its load timestamp as the only audit column."""
        df = self.table(name).read().withColumnRenamed("loaded_at", SOURCE_LOADED_AT)
        return df.drop(*self.models[name].stamps)

    def _evaluate(self, model: Model, read_model: Reader) -> DataFrame:
        context_args = {"as_of": self.run.as_of, "spark": self.spark}

        def resolve_input(name: str) -> object:
            if name in context_args:
                return context_args[name]
            return read_model(name) if name in self.models else self.sources(name)

        return model.build(*map(resolve_input, model.inputs))

    def _needs(self, names: Iterable[str]) -> dict[str, list[str]]:
        """Map the given models and all upstream models to their direct dependencies."""
        dependencies, pending = {}, list(names)
        while pending:
            name = pending.pop()
            if name not in self.models:
                raise ValueError(
                    f"no model {name!r}; there are {', '.join(self.models)}"
                )
            if name not in dependencies:
                dependencies[name] = [
                    dep for dep in self.models[name].inputs if dep in self.models
                ]
                pending += dependencies[name]
        return dependencies
