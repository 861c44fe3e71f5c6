"""Models trained on transcripts and emotion profiles. Only fixed-size summaries are collected to the driver."""
