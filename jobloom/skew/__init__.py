"""Data skew handling: distributes the rows of hot keys across many tasks.

A join or window sends all rows of a key to one task, so a key with a third of the rows creates a straggler that
stalls the whole stage. This library's operators sample their input first and split any hot keys they detect:

* ``salting`` splits a join key into salt buckets (*lanes*) and replicates the other side's matching rows to each.
* ``cuts`` range-partitions a window key into *slices* by sort order. ``ordered_groups`` evaluates the window per slice
  and combines the result with summaries of the other slices. ``figures`` has the window functions that support this.

Sampling only affects how work is distributed; results are always exact. Inputs that fit in one task are not sampled,
and Spark's standard plan is used when there are no hot keys.
"""
