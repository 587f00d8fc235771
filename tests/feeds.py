"""Small hand-built feed tables for tests. Customer keys, e-mails and lines
are made up for the tests; region names and ids follow the region list."""

from __future__ import annotations

import datetime as dt

from feedmart.sources.tables import FeedTables

# A few entries of the region list of values (id = position in the list).
REGIONS = [
    (19, "Карачаево-Черкесская Республика"),
    (30, "Москва"),
    (52, "Республика Коми"),
    (60, "Республика Хакасия"),
    (64, "Санкт-Петербург"),
    (65, "Саратовская область"),
    (85, "Ярославская область"),
]
# Outlet codes and the region they stand for.
OUTLETS = [("1", "Москва"), ("2", "Санкт-Петербург")]
BRANCH_HEADER = "branch,client_id,region,first_purchase,orders_count,payment_sum"
OUTLET_HEADER = "email,filial_id,reg_timestamp,orders_last_month,payment_sum"

LINE_SCHEMA = ("line_id bigint, file_id bigint, client_code string, period string, line_no int, "
               "line string, received_at timestamp")
FILE_SCHEMA = "file_id bigint, file_name string, client_code string, period string, received_at timestamp"


class FeedBuilder:
    """Accumulates delivered files and builds :class:`FeedTables`."""

    def __init__(self, spark, clients=(("br", "branch"), ("ou", "outlet")), increments=()):
        self.spark = spark
        self.clients = list(clients)
        self.increments = list(increments)
        self.lines, self.files = [], []
        self._day = dt.datetime(2020, 1, 1)

    def deliver(self, client, period, data_lines, file_name=None, header=None):
        fmt = dict(self.clients)[client]
        header = header or (BRANCH_HEADER if fmt == "branch" else OUTLET_HEADER)
        file_id = len(self.files) + 1
        self._day += dt.timedelta(days=1)
        name = file_name or f"{client}_{period}_000.csv"
        self.files.append((file_id, name, client, period, self._day))
        for no, text in enumerate([header, *data_lines], start=1):
            self.lines.append((len(self.lines) + 1, file_id, client, period, no, text, self._day))
        return file_id

    def tables(self) -> FeedTables:
        s = self.spark
        return FeedTables(
            lines=s.createDataFrame(self.lines, LINE_SCHEMA),
            files=s.createDataFrame(self.files, FILE_SCHEMA),
            clients=s.createDataFrame([(c, f, c.upper(), "2010-01", None) for c, f in self.clients],
                                      "client_code string, feed_format string, display_name string, "
                                      "first_period string, last_period string"),
            regions=s.createDataFrame(REGIONS, "region_id int, region_name string"),
            outlets=s.createDataFrame(OUTLETS, "outlet_code string, region_name string"),
            increments=s.createDataFrame(
                [(i + 1, c, p, line) for i, (c, p, line) in enumerate(self.increments)],
                "line_id bigint, client_code string, period string, line string"),
        )
