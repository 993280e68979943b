"""Query plans: reports, dashboards, exploration and table maintenance."""
