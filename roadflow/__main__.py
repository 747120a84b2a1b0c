from roadflow.plans.cli import main

main()
