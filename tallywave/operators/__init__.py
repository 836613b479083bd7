"""DataFrame transformations for consent, profiles, alerts and reports."""
