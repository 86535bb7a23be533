"""Small views for ad hoc data exploration. Each isolates one step of an analysis."""
