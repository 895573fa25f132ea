"""Views defined in Spark SQL, the only form a catalog can persist."""

from dataclasses import dataclass
from datetime import date
from string import Template

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SqlView:
    """A SQL template where ``$name`` references another model and ``$as_of`` is the as-of date."""

    template: str

    @property
    def inputs(self) -> list[str]:
        """The template's placeholder names, in the order ``__call__`` expects their values."""
        return Template(self.template).get_identifiers()

    def over(self, table_names: dict[str, str], as_of: date | None) -> str:
        """Render the SQL with the given table names and as-of date."""
        return Template(self.template).substitute(table_names, as_of=f"DATE '{as_of}'")

    def __call__(self, *args: DataFrame | date) -> DataFrame:
        """Evaluate the view with DataFrames bound to its table placeholders."""
        input_dfs = dict(zip(self.inputs, args, strict=True))
        as_of = input_dfs.pop("as_of", None)
        spark = next(iter(input_dfs.values())).sparkSession
        return spark.sql(
            self.over({name: f"{{{name}}}" for name in input_dfs}, as_of), **input_dfs
        )
