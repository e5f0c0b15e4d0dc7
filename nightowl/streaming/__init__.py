"""Jobs that keep results current as dump files land or dump rows arrive.

Every job here is a Structured Streaming query with a ``foreachBatch`` sink.
The query's checkpoint records which input each micro-batch took; the sink
writes everything a batch produces under that batch's id, replacing the
batch's earlier output if it was cut short. A restarted query replays an
unfinished batch with the same input and the same id, so each input file or
row is counted exactly once across runs, stops and restarts.
"""
