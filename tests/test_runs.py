"""Write-side runs end to end on temporary copies of the tables."""

from __future__ import annotations

import json
import re

from vitrine import schemas
from vitrine.operators import crawl as cr
from vitrine.sources.tables import read_seeds


def test_seed_csv_round_trip(spark, tmp_path):
    # Made-up seed rows, including a quoted name with a comma.
    path = tmp_path / "seeds.csv"
    path.write_text(
        "site_url,women_collection_url,shop_name\n"
        "https://www.alpha-shoes.example/,https://alpha-shoes.example/collections/women,\n"
        "https://beta.example,https://beta.example/c,\"Beta, Paris\"\n"
        ",https://gamma.example/c,Gamma\n",
        encoding="utf-8",
    )
    seeds = read_seeds(spark, str(path), "csv")
    assert seeds.schema == schemas.SHOP_SHEET
    got = [tuple(r) for r in cr.clean_seeds(seeds).collect()]
    assert got == [
        ("https://www.alpha-shoes.example/", "https://alpha-shoes.example/collections/women", "Alpha-shoes"),
        ("https://beta.example", "https://beta.example/c", "Beta, Paris"),
    ]
