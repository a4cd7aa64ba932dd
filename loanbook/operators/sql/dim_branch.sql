SELECT branch_id, state, region FROM branches
