"""Run parameters a job uses when it is started without arguments.

They describe the sample schedule the jobs ship with: the report day and month,
the business, offer and place looked at by single-slice jobs, and the zone.
Date ranges default to ``None`` on both sides, which means the whole booking log.
"""

ZONE = "UTC"
REPORT_DATE = "2024-01-19"
REPORT_MONTH = "2024-02-01"
BUSINESS_ID = 1
DEAL_ID = 1
RESERVATION_DEAL_ID = 2
PLACE_ID = 1
GATE_MODE = "any"
# Days that the stored daily facts and the booking logs share.
REPAIR_FIRST = "2024-01-01"
REPAIR_LAST = "2024-01-28"
