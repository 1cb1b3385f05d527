"""Standings, form, streaks and ratings computed from played matches."""
