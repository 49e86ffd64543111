"""Tables that are updated incrementally as files land in the warehouse.

There are no watermarks, so late and out-of-order rows are always processed. Each table shares a
state directory with its stream's checkpoint. Restarting the stream on that directory resumes from
the checkpoint with exactly-once semantics.
"""
