"""Results do not depend on how the input happens to be partitioned or ordered."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.plans import warehouse as W
from stratum.session import new_run_folder
from stratum.sources import TableStore

RUN = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)


def _fact(spark, sources):
    store = TableStore(spark, new_run_folder(spark, "partitioning"))
    return sorted(map(tuple, W.build_star(store, sources, RUN).collect()), key=repr)


def test_fact_does_not_depend_on_partitioning(spark, sf0001):
    plain = W.read_sources(spark, sf0001)
    shuffled = W.RentalSources(
        users=plain.users,
        bookings=plain.bookings.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=4)),
        properties=plain.properties.repartition(5, F.rand(seed=5)),
        hosts=plain.hosts.repartition(3, F.rand(seed=6)),
        destinations=plain.destinations.repartition(2, F.rand(seed=7)),
    )
    assert _fact(spark, plain) == _fact(spark, shuffled)
