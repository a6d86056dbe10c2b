"""Incremental jobs on Structured Streaming.

Every sink is a ``foreachBatch`` that writes the micro-batch's output under
``batch_id=<id>``. After a restart, Spark replays an unfinished micro-batch with the same id, so
its folder is simply overwritten: output is written exactly once per key. Progress (source
offsets and operator state) lives in the query's checkpoint folder under the shared checkpoint
root.
"""
