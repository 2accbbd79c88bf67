"""Structured Streaming jobs that keep results current as polls and documents land.

Sources are file streams over landing folders (``readStream`` with a declared schema), run with
``trigger(availableNow=True)``: each run consumes what has landed, then stops, and the next run
resumes from the checkpoint. Jobs that need exact per-batch bookkeeping use ``foreachBatch``
and write each batch's output once, under the batch id and with a commit marker, so a batch
re-run after a failure never doubles anything and nothing is ever overwritten.
"""
