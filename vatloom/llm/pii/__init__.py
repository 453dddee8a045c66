"""Detection and redaction of personally identifiable information (PII).

Strict rules find unambiguous matches (`rules`). High-recall patterns generate further, overlapping
spans (`candidates`), which boosted trees score by format and context (`features`, `boosting`).
Candidates are selected using thresholds calibrated on held-out examples (`training`, `detector`).
Synthetic examples can be used when no labelled data is available (`examples`). Names and addresses
aren't covered.
"""
