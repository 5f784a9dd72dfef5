"""Names of the columns that operators read and add. All times are Unix milliseconds."""

# Input columns: the event time and a unique sequence number giving the arrival order.
EVENT_TIME = "event_ms"
SEQ = "seq"

# Bounds of the half-open window [START, END).
WINDOW_START = "window_start_ms"
WINDOW_END = "window_end_ms"

# The watermark a row emits for subsequent rows, and the watermark in effect when it arrived.
WATERMARK = "watermark_ms"
WM_BEFORE = "wm_before"

# Status columns: whether a row is late, the seq of the row that closed the window, and the close reason.
IS_LATE = "is_late"
CLOSING_SEQ = "closing_seq"
CLOSED_BY = "closed_by"
