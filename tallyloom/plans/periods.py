"""Default period ranges for the modelled tables. Every job takes its periods as arguments."""

from datetime import date

# Film year range for the actor tables.
FIRST_YEAR = 1970
LAST_YEAR = 2022

# Season range for the player tables.
FIRST_SEASON = 1996
LAST_SEASON = 2023

# Date range for the host tables and activity reports.
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2023, 1, 31)

# Date range for the user and browser date lists.
FIRST_DEVICE_DAY = date(2023, 1, 21)
LAST_DEVICE_DAY = date(2023, 2, 1)

# The latest season with games.
LAST_GAME_SEASON = 2022
