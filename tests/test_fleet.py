"""Growth of the fleet: deliveries in any order and grouping give the same figures."""

import datetime as dt
from itertools import permutations

from cityledger.plans import fleet

SCHEMA = "start_time timestamp_ntz, bike_id long, start_station_id int, end_station_id int"
DAY = {k: dt.datetime(2019, 2, k, 23, 59) for k in (1, 2, 3)}
DELIVERIES = [[(DAY[2], 7, 1, 2), (DAY[2], 7, 2, 1), (DAY[3], 8, 3, 3)], [(DAY[1], 7, None, 2), (DAY[3], 9, 1, 2)],
              [(DAY[1], 8, 3, 3), (None, 5, 1, 1)], []]


def test_late_rentals_correct_earlier_dates(spark, tmp_path):
    expected = [(dt.date(2019, 2, 1), 2, 2, 2, 1, 1), (dt.date(2019, 2, 2), 2, 0, 2, 1, 2), (dt.date(2019, 2, 3), 2, 1, 3, 0, 2)]
    orders = list(permutations(DELIVERIES))[::9] + [([row for rows in DELIVERIES for row in rows],)]
    for number, deliveries in enumerate(orders):
        version = 0
        for rows in deliveries:
            version = fleet.add_rentals(spark, str(tmp_path / str(number)), version, spark.createDataFrame(rows, SCHEMA))
        found = fleet.fleet_growth(spark, str(tmp_path / str(number)), version)
        assert sorted(map(tuple, found.collect())) == expected
