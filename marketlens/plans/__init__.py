"""The queries: functions from input DataFrames (and parameters) to a result DataFrame.

* ``sales``      seller, category and daily order reports, birthday reports, order de-duplication
* ``snapshots``  daily closing prices of listings and price statistics over snapshots
* ``listings``   collected search pages and item lookups turned into listing and detail tables
* ``report``     price distribution and category rankings of the listed item details, CSV export
* ``quality``    declared-constraint checks and the quality report
* ``ingest``     loading raw rows into the declared tables with a quarantine for bad rows
"""
