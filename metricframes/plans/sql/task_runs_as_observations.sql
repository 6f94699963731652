select * from {{task_observations}}
