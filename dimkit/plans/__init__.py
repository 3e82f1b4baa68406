"""Runnable jobs over a storage root of bronze tables: loads, backfills and reports.

Every job takes ``(spark, root, ...)``, reads the tables it needs from ``root`` by name and
returns a DataFrame. Jobs that store results write below the session's checkpoint folder
(see :func:`dimkit.session.work_root`).
"""
