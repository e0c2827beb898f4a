"""Data quality: the checks that gate the build, and reports that explain their failures."""
