"""Load a saved template model or classifier."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from smeltery.signs.classifier import Classifier
from smeltery.signs.templates import TemplateScorer
from smeltery.sources.tables import Table


class Ranker(Protocol):
    """A model that ranks the most likely signs for each image."""

    def rank(self, images: DataFrame) -> DataFrame:
        """Replace ``pixels`` with ``score_rank``, ``predicted_label``, letter and confidence."""


def load_model(spark: SparkSession, path: str) -> Ranker:
    """Load the template table or trained classifier saved at ``path``."""
    template_table = Table(spark, path)
    return (
        TemplateScorer(template_table.read())
        if template_table.exists()
        else Classifier(path)
    )
