"""Industry names: exchange categories to the screen's English groups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws

# Exchange industry category (as printed on the listing pages) -> the screen's
# industry group. Names not listed pass through unchanged; blank is 'Other'.
INDUSTRY_GROUPS = {
    "半導體業": "Semiconductor",
    "電腦及週邊設備業": "Computer",
    "電子零組件業": "Electronics",
    "通信網路業": "Communication",
    "光電業": "Electronics",
    "其他電子業": "Electronics",
    "電子通路業": "Electronics",
    "數位雲端": "AI Server",
    "航運業": "Other",
    "金融保險業": "Other",
    "鋼鐵工業": "Other",
    "建材營造": "Other",
    "食品工業": "Other",
    "塑膠工業": "Other",
    "電機機械": "Other",
    "生技醫療業": "Other",
    "貿易百貨": "Other",
    "油電燃氣業": "Other",
    "文化創意業": "Other",
    "居家生活": "Other",
    "綠能環保": "Other",
    "運動休閒": "Other",
    "存託憑證": "Other",
    "其他": "Other",
    "未分類": "Other",
}

# Per-industry score used by the thirteen-feature builder; any other industry
# scores DEFAULT_INDUSTRY_SCORE.
INDUSTRY_SCORES = {
    "Semiconductor": 1.2,
    "Electronics": 1.1,
}
DEFAULT_INDUSTRY_SCORE = 0.5


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def normalize_industry(raw: Column) -> Column:
    """Industry group of a raw industry cell (trimmed; blank gives 'Other')."""
    cell = strip_ws(raw)
    return F.coalesce(F.try_element_at(_map_literal(INDUSTRY_GROUPS), cell),
                      F.nullif(cell, F.lit("")), F.lit("Other"))


def industry_score(industry: Column) -> Column:
    """Lookup score of an industry group, exact and case-sensitive."""
    return F.coalesce(F.try_element_at(_map_literal(INDUSTRY_SCORES), industry),
                      F.lit(DEFAULT_INDUSTRY_SCORE))
