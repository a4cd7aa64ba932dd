SELECT agent_id, branch_id, hire_date, active_flag FROM agents
