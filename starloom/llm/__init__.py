"""Operators for preparing text corpora on which language models are trained.

Each module holds one operator as DataFrame -> DataFrame functions;
:mod:`starloom.llm.jobs` applies them to a folder of tables.  Functions that
run in Python workers are shipped with the job, so executors need numpy,
pyarrow, xxhash and tokenizers, but not this package.
"""

from starloom.workers import ship_by_value

ship_by_value(__name__)
