"""Nested cost-document access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaje.functions.numeric import nan_to_null
from paisaje.sources.tables import COST_CATEGORIES, COST_ROOT, PRICE_LEAF


def category_price(category: str, root: str = COST_ROOT) -> Column:
    """Price of one category; null when the root, category or price is null or NaN."""
    return nan_to_null(F.col(root).getField(category).getField(PRICE_LEAF))


def cost_prices(root: str = COST_ROOT) -> list[Column]:
    """The four category prices, aliased by category name."""
    return [category_price(c, root).alias(c) for c in COST_CATEGORIES]


def flatten_cost_documents(costos: DataFrame) -> DataFrame:
    """One flat row per stored cost document row (replays included).

    Columns: _id, pais, capital, continente, region, poblacion, the four
    prices and registrado_en.  Names are kept exactly as stored.
    """
    return costos.select(
        "_id", "pais", "capital", "continente", "region", "poblacion",
        *cost_prices(), "registrado_en",
    )
