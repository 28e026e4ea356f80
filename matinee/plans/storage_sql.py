"""DuckDB reference queries for the plans in :mod:`matinee.plans.storage`."""

from matinee.plans.importing_sql import IMPORT_MOVIES, IMPORT_RATINGS, IMPORT_USERS
from matinee.plans.streams_sql import STREAM_IMPLICIT_RATINGS

EXPORT_EVENTS_CSV = "SELECT * FROM user_events"

BACKUP_RESTORE_EVENTS = "SELECT * FROM user_events"

EXPIRE_OLD_EVENTS = """
SELECT * FROM user_events WHERE event_timestamp >= TIMESTAMPTZ '2025-02-15 20:30:00+00'
"""

SCAN_DATABASE_RATINGS = """
SELECT user_id, movie_id, rating FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
"""

IMPORT_TO_DATABASE = f"""
SELECT 'users' AS table_name, * FROM ({IMPORT_USERS})
UNION ALL BY NAME SELECT 'movies' AS table_name, * FROM ({IMPORT_MOVIES})
UNION ALL BY NAME SELECT 'ratings' AS table_name, * FROM ({IMPORT_RATINGS})
"""

# Expected output of stream_ratings_to_database, excluding database-generated columns.
RATINGS_SENT_TO_DATABASE = f"""
SELECT user_id, movie_id, rating, timestamp FROM ({STREAM_IMPLICIT_RATINGS})
"""

# Expected output of append_events_to_database, excluding database-generated columns.
EVENTS_SENT_TO_DATABASE = "SELECT * EXCLUDE (id, created_at) FROM user_events"
