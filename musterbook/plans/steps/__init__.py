"""Individual staffing pipeline steps, for inspecting each step's output on the full table."""
