"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the business tables from ``data_dir`` (``transactions``,
``score_requests``, ``request_fields``, ``model_weights``), runs the library
operators and returns a lazy DataFrame.  Jobs that must leave a table behind
(a training table, a fitted model, a de-duplicated feed) write it under the
session's checkpoint folder.
"""
