"""The best offers for every budget and every demand, without comparing all offers with each other or with all requests.

Offers are cut down where they lie: a task keeps only those that could still matter,
and what the tasks keep is small, because it depends on how many different ratings and
configurations there are, not on how many offers.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan import workspace

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OFFER_SCHEMA = "ram_gb double, storage_gb double, price double, rating double, url string, slot int, name string"
VALUES = ["price", "rating", "ram_gb", "storage_gb"]


class Offer(NamedTuple):
    ram_gb: float
    storage_gb: float
    price: float
    rating: float
    url: str
    slot: int
    name: str | None

    @property
    def preference(self) -> tuple:
        """Better offers first: by rating, then price, url and slot."""
        return -self.rating, self.price, self.url.encode(), self.slot


def add_offer(best: list[Offer], offer: Offer, count: int) -> list[Offer]:
    """The ``count`` best offers with different names among ``best`` (in order) and one more; ``best`` itself if it changes nothing."""
    if len(best) == count and offer.preference > best[-1].preference:
        return best
    same = next((other for other in best if other.name == offer.name), None)
    if same and same.preference <= offer.preference:
        return best
    return sorted([other for other in best if other is not same] + [offer], key=lambda o: o.preference)[:count]


def ladder(offers: Iterable[Offer], count: int) -> tuple[list[Offer], list[list[Offer]]]:
    """The offers that enter the ``count`` best as the budget grows, and the best after each.

    Every entry after the first few raises a rating among the best, so a ladder has at most
    ``count`` times as many steps as there are different ratings.
    """
    entered, steps, best = [], [], []
    for offer in sorted(offers, key=lambda o: (o.price, o.preference)):
        now = add_offer(best, offer, count)
        if now is not best:
            best = now
            entered.append(offer)
            steps.append(best)
    return entered, steps


def _keep_ladders(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    kept: dict[tuple, list[Offer]] = {}
    for batch in batches:
        for offer in map(Offer._make, zip(*(column.to_pylist() for column in batch.columns), strict=True)):
            kept.setdefault((offer.ram_gb, offer.storage_gb), []).append(offer)
        kept = {spec: ladder(offers, count)[0] for spec, offers in kept.items()}
    rows = [offer for offers in kept.values() for offer in offers]
    string = pa.string()
    types = [pa.float64()] * 4 + [string, pa.int32(), string]
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=list(Offer._fields))


def recommend(offers: DataFrame, requests: DataFrame, count: int = 5) -> DataFrame:
    """For each request the ``count`` best-rated offers, with different names, that cost no more and have no less RAM and storage.

    First each RAM and storage configuration keeps the offers that are among its best for some budget.
    These go to every task: their number is bounded by configurations and ratings.  Requests
    then find their budget's step by binary search; they are neither shuffled nor sorted.
    """
    def cut(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(lambda batches: _keep_ladders(batches, count), OFFER_SCHEMA)

    kept = cut(cut(offers.select(*Offer._fields)).repartition("ram_gb", "storage_gb")).collect()
    shared = offers.sparkSession.sparkContext.broadcast([tuple(row) for row in kept])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_offers = [Offer._make(row) for row in shared.value]
        levels = [sorted({offer[i] for offer in all_offers}) for i in (0, 1)]
        ladders: dict[tuple, tuple] = {}
        for batch in batches:
            found = []
            for request_id, price, *demand in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                at = tuple(bisect_left(level, value) for level, value in zip(levels, demand, strict=True))
                if at not in ladders:
                    fitting = [o for o in all_offers if o.ram_gb >= demand[0] and o.storage_gb >= demand[1]]
                    entered, steps = ladder(fitting, count)
                    ladders[at] = [offer.price for offer in entered], steps
                prices, steps = ladders[at]
                step = bisect_right(prices, price)
                best = steps[step - 1] if step else []
                found += [(request_id, rank, o.url, o.slot, o.name, o.price, o.rating) for rank, o in enumerate(best, 1)]
            types = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
            columns = list(zip(*found, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["request_id", "rank", "url", "slot", "name", "price", "rating"])

    asked = requests.select("request_id", "price", "ram_gb", "storage_gb").dropna()
    return asked.mapInArrow(answer, "request_id long, rank int, url string, slot int, name string, price double, rating double")


def _unbeaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows of price, rating, RAM and storage those that no other row beats."""
    front = np.empty((0, 4))
    for batch in batches:
        rows = np.concatenate([front, np.stack([column.to_numpy() for column in batch.columns], axis=1)])
        goods = np.unique(rows * [1, -1, -1, -1], axis=0)  # less is better; a row is only beaten by earlier ones
        front = []
        while len(goods):
            front.append(goods[0])
            goods = goods[(goods < goods[0]).any(axis=1)]
        front = np.array(front).reshape(-1, 4) * [1, -1, -1, -1]
    yield pa.RecordBatch.from_arrays([pa.array(front[:, i]) for i in range(4)], names=VALUES)


def best_value(offers: DataFrame) -> DataFrame:
    """Offers that no other beats on price, rating, RAM and storage together; equal ones of one name form one row.

    Only the cheapest price per rating and configuration can be unbeaten.  What is left is
    filtered in each task, and the survivors once more together.
    """
    workspace.shared_dir(offers.sparkSession)
    offers = offers.checkpoint()  # read twice below
    cheapest = offers.groupBy("rating", "ram_gb", "storage_gb").agg(F.min("price").alias("price")).select(*VALUES)
    schema = ", ".join(f"{c} double" for c in VALUES)
    front = cheapest.mapInArrow(_unbeaten, schema).coalesce(1).mapInArrow(_unbeaten, schema)
    first = F.min(F.struct("url", "slot")).alias("first")
    return offers.join(front, VALUES).groupBy("name", *VALUES).agg(first, F.count("*").alias("n_listings")).select(
        "first.url", "first.slot", "name", *VALUES, "n_listings")
